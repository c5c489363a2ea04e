"""Run independent test cases concurrently, since a single small Spark job leaves cores idle."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def check_queries_concurrently(
    request, check: Callable[[Callable], None]
) -> dict[Callable, Future]:
    """Run `check` on the `query` parameter of each selected test that uses the calling fixture."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(check, query) for query in queries}


def run_marked_tests(request) -> dict[pytest.Function, Future]:
    """Run the selected tests marked `side_by_side` concurrently, each in its own Spark session.

    Apart from `tmp_path`, they may only use session-scoped fixtures from the root `conftest.py`.
    """

    def resolve_argument(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return request.getfixturevalue("tmp_path_factory").mktemp("side-by-side")
        value = request.getfixturevalue(name)
        return value.newSession() if name == "spark" else value

    args_by_test = {
        test: [
            resolve_argument(test, name)
            for name in inspect.signature(test.function).parameters
        ]
        for test in request.session.items
        if test.get_closest_marker("side_by_side")
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            test: pool.submit(test.function, *args)
            for test, args in args_by_test.items()
        }
