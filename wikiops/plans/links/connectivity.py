"""Article graph analysis. Edges are direct links between articles; redirects are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wikiops.conventions import ORPHANS
from wikiops.operators.categories import flag_members
from wikiops.operators.graph.components import connected_components
from wikiops.operators.graph.pagerank import pagerank
from wikiops.operators.graph.search import shortest_distances
from wikiops.operators.links import article_links
from wikiops.operators.pages import articles, page_name_lookup
from wikiops.sources.snapshot import Snapshot, Source, open_snapshot


def _build_article_graph(wiki: Snapshot) -> tuple[DataFrame, DataFrame]:
    nodes = articles(wiki.page).select("page_id")
    return nodes, article_links(wiki.page, wiki.linktarget, wiki.pagelinks)


def article_islands(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components (islands) of the article graph.

    Orphan counts miss isolated groups whose members all have incoming links. Returns each article's
    ``page_id``, ``island_id`` (the component's smallest page id), ``island_size`` and ``mainland``
    (whether it is in the largest component).
    """
    nodes, edges = _build_article_graph(open_snapshot(spark, source))
    components = connected_components(nodes, edges)
    return components.toDF("page_id", "island_id", "island_size", "mainland")


def link_distance_from_main_page(
    spark: SparkSession, source: Source, *, start: str = "Main_Page"
) -> DataFrame:
    """Compute the shortest-path distance, in links, from the article `start` to every article.

    Returns ``page_id``, ``distance`` (null if unreachable) and whether the article is ``tagged`` as
    an orphan.
    """
    wiki = open_snapshot(spark, source)
    nodes, edges = _build_article_graph(wiki)
    start_page = page_name_lookup(
        articles(wiki.page).filter(col("page_title") == start)
    )
    reachable = shortest_distances(edges, start_page.select("page_id"))
    distances = nodes.join(
        reachable.selectExpr("node AS page_id", "distance"), "page_id", "left"
    )
    return flag_members(distances, wiki.categorylinks, ORPHANS, "tagged")


def article_link_rank(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each article's PageRank, to separate well-connected tagged orphans from isolated ones.

    Returns ``page_id``, ``score`` (mean of 1) and whether the article is ``tagged`` as an orphan.
    """
    wiki = open_snapshot(spark, source)
    scores = pagerank(*_build_article_graph(wiki), iterations, damping).toDF(
        "page_id", "score"
    )
    return flag_members(scores, wiki.categorylinks, ORPHANS, "tagged")
