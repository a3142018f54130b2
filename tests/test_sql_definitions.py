"""Every query that SQL can state returns what its SQL says."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from farelane.plans import ridership, roads, shooting
from farelane.plans.catalog import get_named_queries
from tests.compare import assert_matches_sql

SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in (files("farelane.plans") / "sql").iterdir()
}
QUERIES = [
    query for name, query in get_named_queries().items() if name in SQL_QUERY_NAMES
]
# Lengths are differences of coordinates near 10^7 feet, so two right formulas agree to about 10^-8 feet a link.
# Shifts are rounded to nine decimals, where a half may fall either way.
ABS_TOLERANCES = {
    roads.__name__: 1e-6,
    ridership.__name__: 1e-9,
    shooting.__name__: 1.5e-9,
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def comparisons(spark, request) -> Iterator[dict[Callable, Future]]:
    """No one of these small queries keeps the machine busy, so the selected ones are compared four at a time."""
    folder = request.getfixturevalue(request.param)

    def compare(query: Callable) -> None:
        assert_matches_sql(
            query(spark, folder),
            query.__name__,
            folder,
            ABS_TOLERANCES[query.__module__],
        )

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in dict.fromkeys(selected)}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_its_sql(comparisons, query):
    comparisons[query].result()
