from fractions import Fraction
from statistics import mean, pvariance

from obsflow.operators.clipping import compute_sigma_clipped_stats
from tests.support.compare import values
from tests.support.rows import make_df

SERIES = {
    "all equal": [2] * 5,
    "exactly on the limit": [0] * 9 + [10],
    "each outlier hides the next": [-1, 1] * 20 + [4**power for power in range(2, 12)],
    "just past the limit": [0] * 10 + [10],
}


def reference_sigma_clip(samples):
    inliers, iterations = [*map(Fraction, samples)], 0
    while outliers := [
        x for x in inliers if (x - mean(inliers)) ** 2 > 9 * pvariance(inliers)
    ]:
        inliers, iterations = [x for x in inliers if x not in outliers], iterations + 1
    return len(inliers), iterations, max(inliers)


def test_removes_outliers_until_convergence(spark):
    rows = [(name, x) for name, samples in SERIES.items() for x in [*samples, None]]
    stats_df = compute_sigma_clipped_stats(
        make_df(spark, "name string, x double", rows), ["name"], "x"
    )

    expected = sorted(
        (name, *reference_sigma_clip(samples)) for name, samples in SERIES.items()
    )
    assert values(stats_df, "name", "kept", "rounds", "max") == expected
    assert [iterations for _, _, iterations, _ in expected] == [0, 10, 0, 1]
