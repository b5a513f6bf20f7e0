from obsflow.history import queries, sql
from obsflow.plans.sql import CITY_STATS
from tests.support.compare import values
from tests.support.dataset import parametrize_queries_with_sql


@parametrize_queries_with_sql(queries, sql)
def test_queries_match_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)
