import random

import numpy as np

from obsflow.llm.pair_index import MergeRules


def reference_bpe_merge(word, rules):
    text = "".join(map(chr, word))
    for left, right, merged in rules:
        text = text.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, text))


def test_independent_merge_rules_share_a_level():
    merges = MergeRules([(0, 1, 10), (2, 3, 11), (0, 3, 12), (1, 2, 13), (10, 13, 14)])
    assert merges.levels[:-1].tolist() == [1, 1, 1, 2, 3]


def test_merging_by_level_matches_sequential_merging():
    rng = random.Random(0)
    for _ in range(100):
        pairs = {}
        while (next_id := 4 + len(pairs)) < 40:
            pairs.setdefault(
                tuple(rng.randrange(rng.choice((4, next_id))) for _ in "lr"), next_id
            )
        rules = [(*pair, merged) for pair, merged in pairs.items()]
        words = [rng.choices(range(4), k=12) for _ in range(50)]

        tokens, offsets = MergeRules(rules).apply(np.ravel(words), np.arange(51) * 12)

        actual = [
            word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])
        ]
        assert actual == [reference_bpe_merge(word, rules) for word in words]
