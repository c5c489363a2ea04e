"""Reconstruct paginated calendar listings by following page tokens.

This is a shortest-path search over tokens. A *link* records that a token is reached in `hops` pages
either `via` another token or, if `via` is null, from the first page `first_page_id`. Each iteration
uses pointer jumping to double a link's length, so a listing of n pages takes about log2(n)
iterations and the links table never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from seasonbook.keys import ATHLETE_KEY
from seasonbook.operators.lookups import prepare_for_skew_join
from seasonbook.operators.rows import first_per_key
from seasonbook.workspace import materialize

_LINK_KEYS = ["athlete_id", "token", "via"]
_PATH_ORDER = ["hops", "first_page_id", "is_new"]
# Only a link in a cycle can exceed the largest possible page number.
_MAX_HOPS = 2**31 - 2


def page_chains(pages: DataFrame) -> DataFrame:
    """Return each page's listing (`first_page_id`), page number and listing completeness flag.

    Pages that are unreachable from any first page have a null listing and page number.
    """
    next_token = nullif("next_page_token", lit("")).alias("next_token")
    tokens = materialize(
        pages.select("page_id", *ATHLETE_KEY, "page_token", next_token).distinct(),
        "pages",
    )
    is_first = col("page_token").isNull()
    first_page_id = when(is_first, col("page_id"))
    links = tokens.filter(col("next_token").isNotNull()).select(
        *ATHLETE_KEY,
        col("next_token").alias("token"),
        col("page_token").alias("via"),
        lit(1).cast("long").alias("hops"),
        first_page_id.alias("first_page_id"),
        is_first.alias("is_new"),
    )
    paths = _shortest_paths(links).withColumnRenamed("token", "page_token")
    first_pages = tokens.filter(is_first).withColumns(
        {"first_page_id": first_page_id, "hops": lit(0)}
    )
    later_pages = tokens.filter(~is_first).join(
        paths, [*ATHLETE_KEY, "page_token"], "left"
    )
    all_pages = later_pages.unionByName(first_pages, allowMissingColumns=True)
    complete_listings = (
        all_pages.filter(col("next_token").isNull())
        .select(col("first_page_id").alias("listing"), lit(True).alias("is_complete"))
        .distinct()
    )
    return (
        # Orphan pages use their own id as the join key to avoid skew on null keys.
        all_pages.withColumn("listing", coalesce("first_page_id", "page_id"))
        .join(prepare_for_skew_join(complete_listings), "listing", "left")
        .fillna({"is_complete": False})
        .withColumn("page_no", (col("hops") + 1).cast("int"))
        .select("page_id", *ATHLETE_KEY, "first_page_id", "page_no", "is_complete")
    )


def _shortest_paths(links: DataFrame) -> DataFrame:
    """Iterate until every link is resolved or no path from a first page improves."""
    should_continue = bool_or("is_new") & bool_or(col("via").isNotNull())
    links = first_per_key(links, _LINK_KEYS, _PATH_ORDER)
    while True:
        links = materialize(_pointer_jump(links), "links")
        if not links.agg(should_continue).first()[0]:
            return links.filter(col("via").isNull())


def _pointer_jump(links: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, extending each link through its `via` token.

    The link inherits that token's shortest path from a first page and is repointed to the token's
    predecessor. If there are several predecessors, it stays in place to pick up better paths later.
    """
    via, hops = col("via"), col("hops")
    path = col("route")
    predecessor = col("origin")
    in_degree = col("origins")
    token_state = (
        links.groupBy(*ATHLETE_KEY, "token")
        .agg(
            F.min(when(via.isNull(), struct(hops, "first_page_id"))).alias("route"),
            F.min(when(via.isNotNull(), struct(via, hops))).alias("origin"),
            count(via).alias("origins"),
        )
        .withColumnRenamed("token", "via")
    )

    def make_link(*values: Column | bool | None) -> Column:
        names = ["via", *_PATH_ORDER]
        return struct(*(lit(value).alias(name) for name, value in zip(names, values)))

    candidates = array(
        when(
            path.isNotNull(),
            make_link(None, hops + path["hops"], path["first_page_id"], True),
        ),
        when(
            in_degree == 1,
            make_link(predecessor["via"], hops + predecessor["hops"], None, False),
        ),
        when(in_degree > 1, make_link(via, hops, None, False)),
    )
    extended = (
        links.join(prepare_for_skew_join(token_state), [*ATHLETE_KEY, "via"])
        .select(*ATHLETE_KEY, "token", inline(candidates))
        .filter((hops <= _MAX_HOPS) & ~via.eqNullSafe(col("token")))
    )
    resolved = links.filter(via.isNull()).withColumn("is_new", lit(False))
    return first_per_key(resolved.unionByName(extended), _LINK_KEYS, _PATH_ORDER)
