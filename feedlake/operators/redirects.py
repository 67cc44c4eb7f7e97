"""Resolution of stored redirect chains to the final URL that a live request would reach."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from feedlake.operators.pages import is_successful_response
from feedlake.operators.skew import semi_join_materialized, salted_lookup
from feedlake.session import checkpoint, write_down

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30


def resolve_redirects(responses: DataFrame, max_hops: int = MAX_REDIRECTS) -> DataFrame:
    """Resolve each URL to its `final_url` and `n_hops`, using the latest response per URL.

    `outcome` is 'ok', 'failed' or 'missing', depending on the final URL's stored response. It is
    'too_many', with a null `final_url`, if the chain exceeds `max_hops`, as in a redirect loop.
    """
    target = when(col("status").isin(*REDIRECT_STATUSES), col("redirect_to"))
    response = struct(target.alias("target"), is_successful_response().alias("good"))
    latest_responses = checkpoint(
        responses.select("url", "fetched_at", "response_id", response.alias("response"))
        .groupBy("url")
        .agg(max_by("response", struct("fetched_at", "response_id")).alias("response"))
        .select("url", "response.*")
    )
    terminal_urls = latest_responses.filter("target IS NULL").selectExpr(
        "url", "url AS final_url", "0 AS n_hops", "if(good, 'ok', 'failed') AS outcome"
    )
    redirects = latest_responses.filter("target IS NOT NULL")
    paths = _follow_redirects(
        redirects.selectExpr("url", "target AS final_url", "1 AS n_hops"), max_hops
    )
    resolved = salted_lookup(
        paths.filter(col("n_hops") <= max_hops),
        terminal_urls.select("final_url", "outcome"),
        ["final_url"],
        ["url"],
    ).fillna("missing", "outcome")
    unresolved = paths.filter(col("n_hops") > max_hops).selectExpr(
        "url", "'too_many' AS outcome"
    )
    return terminal_urls.unionByName(resolved).unionByName(
        unresolved, allowMissingColumns=True
    )


def find_reachable_urls(
    urls: DataFrame, responses: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Return the distinct input URLs and all URLs within `max_hops` stored redirects of them.

    `resolve_redirects` needs only the responses for these URLs to resolve the input. `responses`
    is scanned once to extract its redirects, which are traversed breadth-first from the input URLs.
    """
    redirects = responses.filter(col("status").isin(*REDIRECT_STATUSES))
    edges = write_down(redirects.select("url", "redirect_to").dropna())
    visited = frontier = write_down(urls.select("url").distinct())
    for _ in range(max_hops):
        next_urls = (
            semi_join_materialized(edges, frontier, ["url"])
            .selectExpr("redirect_to AS url")
            .distinct()
        )
        frontier = write_down(next_urls.subtract(visited))
        if frontier.isEmpty():
            break
        visited = visited.union(frontier)
    return visited


def _follow_redirects(paths: DataFrame, max_hops: int) -> DataFrame:
    """Extend paths by pointer doubling until they terminate or exceed `max_hops`."""
    depth = 1
    while (
        depth <= max_hops
        and not (active_paths := paths.filter(f"n_hops = {depth}")).isEmpty()
    ):
        next_paths = paths.selectExpr(
            "url AS final_url", "final_url AS beyond", "n_hops AS more"
        )
        extended_paths = salted_lookup(
            active_paths, next_paths, ["final_url"], ["url"]
        ).selectExpr(
            "url",
            "coalesce(beyond, final_url) AS final_url",
            "n_hops + coalesce(more, 0) AS n_hops",
        )
        paths = checkpoint(
            paths.filter(f"n_hops < {depth}").unionByName(extended_paths)
        )
        depth *= 2
    return paths
