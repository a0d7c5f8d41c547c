"""Extracts the main content of web pages using per-host consensus on its location.

A single page can be misleading, for example when a short article has long comments or a boilerplate
notice has a neutral class name. Each page therefore first votes for the tag-and-class path of its
best container and reports the content at the other paths within its article. Spark aggregates both
per host, and a second pass extracts the text at the top-voted paths, excluding the host's
boilerplate. Votes are partially aggregated before the shuffle, and pages are shuffled only if the
table of host paths is too large to broadcast.
"""

from collections.abc import Iterator
from operator import attrgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termloom.functions.text import lower_case
from termloom.llm.page_article import Article
from termloom.llm.page_outline import Element, PageOutline, generalize_path, hash_path
from termloom.plans.joins import join_lookup, checkpoint_lookup_table
from termloom.plans.ordering import top_per_group
from termloom.plans.scratch import stage

_HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)"
_VOTE_SCHEMA = pa.schema(
    dict.fromkeys(["host", "path", "exact"], pa.string())
    | {"digest": pa.int64(), "sketch": pa.int64(), "marks": pa.list_(pa.int64())}
)
_MIN_REPEATS = 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of ``url`` without ``www.``, or null if it has no host."""
    return F.nullif(lower_case(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def find_content_paths(
    pages: DataFrame, max_paths_per_host: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Find each host's content paths and boilerplate from ``(url, html)`` rows.

    Returns ``(host, winners, furniture)``. ``winners`` holds ``(path, exact, votes)`` structs,
    ordered by descending votes and then by path. ``path`` is generalized, and ``exact`` is its most
    common exact form. A host with several layouts has up to ``max_paths_per_host`` entries, each
    with at least two votes and ``min_share`` of the top path's votes. Identical texts count as one
    vote, which prevents a boilerplate notice from winning.

    ``furniture`` holds the boilerplate hashes, one per path and text that appear in at least three
    of the host's articles and at least ``min_share`` of them. Near-duplicate articles usually count
    as one toward these thresholds.
    """
    host_pages = pages.select(extract_host("url").alias("host"), "html").dropna()
    votes = stage(
        host_pages.mapInArrow(_compute_votes, from_arrow_schema(_VOTE_SCHEMA))
    )
    host_paths = _rank_content_paths(votes, max_paths_per_host, min_share)
    return host_paths.join(_find_host_boilerplate(votes, min_share), "host", "full")


def extract_articles(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, path, by_consensus)`` for each ``(page_id, url, html)`` row.

    ``text`` is the content at the first of the host's ``paths`` present in the page, plus the
    headline and any containers between the two. ``paths`` defaults to :func:`find_content_paths`
    on these pages. A page with no matching path or no host falls back to its own best container.
    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, hidden elements and reader
    comments are excluded. Character references are decoded, whitespace within a block is collapsed
    to one space, and blocks are joined with newlines. Score ties go to the first container.

    A page that is null, empty or has no article produces empty text. Pages of any length or depth
    are parsed in full, and unclosed or stray tags are handled much as in a browser. Duplicate rows
    each get a result, other columns are ignored, and empty input produces an empty result.
    """
    paths = checkpoint_lookup_table(
        find_content_paths(pages) if paths is None else paths
    )
    host_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    extract_udf = F.arrow_udf(
        _extract_article_batch, "text string, path string, by_consensus boolean"
    )
    article = extract_udf("html", "winners", "furniture").alias("it")
    articles = join_lookup(host_pages, paths, "host", "left").select(
        "page_id", "url", article
    )
    return articles.select("page_id", "url", "it.*")


def _rank_content_paths(
    votes: DataFrame, max_paths_per_host: int, min_share: float
) -> DataFrame:
    distinct_votes = votes.groupBy("host", "path", "digest").agg(
        F.max("exact").alias("exact")
    )
    exact_path_counts = distinct_votes.groupBy("host", "path", "exact").count()
    paths = exact_path_counts.groupBy("host", "path").agg(
        F.max(F.struct("count", "exact")).exact.alias("exact"),
        F.sum("count").alias("votes"),
    )
    top_paths = top_per_group(
        paths.where("votes > 1"), "host", [F.desc("votes"), "path"], max_paths_per_host
    )
    ranked = F.collect_list(
        F.struct("rank", F.struct("path", "exact", "votes").alias("winner"))
    )
    host_paths = top_paths.groupBy("host").agg(
        F.sort_array(ranked).winner.alias("winners")
    )
    min_votes = min_share * F.col("winners")[0].votes
    return host_paths.withColumn(
        "winners", F.filter("winners", lambda winner: winner.votes >= min_votes)
    )


def _find_host_boilerplate(votes: DataFrame, min_share: float) -> DataFrame:
    occurrences = votes.select(
        "host", "sketch", F.explode("marks").alias("mark")
    ).distinct()
    repeated = (
        occurrences.groupBy("host", "mark")
        .count()
        .where(F.col("count") >= _MIN_REPEATS)
    )
    article_counts = votes.groupBy("host").agg(
        F.count_distinct("sketch").alias("articles")
    )
    boilerplate = join_lookup(repeated, article_counts, "host").where(
        f"count >= {min_share} * articles"
    )
    return boilerplate.groupBy("host").agg(F.collect_list("mark").alias("furniture"))


def _compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = (
            _compute_page_vote(host.as_py(), html.as_py())
            for host, html in zip(*batch.columns)
        )
        yield pa.RecordBatch.from_pylist(list(filter(None, votes)), _VOTE_SCHEMA)


def _compute_page_vote(host: str, html: str) -> dict | None:
    page = PageOutline(html)
    if not (container := page.best_container()).score:
        return None
    article = Article(page, container)
    path = container.path()
    container_text = "\n".join(
        text for _, text in page.blocks[container.start : container.end]
    )
    digest = xxhash.xxh3_64_intdigest(container_text.encode()) >> 1
    content_hashes = article.marks()
    fields = (
        host,
        generalize_path(path),
        path,
        digest,
        article.sketch() if content_hashes else digest,
        content_hashes,
    )
    return dict(zip(_VOTE_SCHEMA.names, fields))


def _extract_article_batch(
    htmls: pa.Array, winners: pa.Array, furniture: pa.Array
) -> pa.Array:
    rows = (
        [field.as_py() for field in page] for page in zip(htmls, winners, furniture)
    )
    return pa.array(
        [
            _extract_article(html or "", paths or [], boilerplate or [])
            for html, paths, boilerplate in rows
        ]
    )


def _extract_article(html: str, winners: list[dict], furniture: list[int]) -> dict:
    page = PageOutline(html)
    matches = next(
        filter(None, (_find_containers(winner, page) for winner in winners)), []
    )
    container = (
        max(matches, key=attrgetter("score")) if matches else page.best_container()
    )
    text = Article(page, container, set(furniture)).text
    return {
        "text": text,
        "path": generalize_path(container.path()),
        "by_consensus": bool(matches),
    }


def _find_containers(winner: dict, page: PageOutline) -> list[Element]:
    """Return the containers at the exact path of ``winner``, falling back to its generalized path."""
    exact_key = hash_path(winner["exact"])
    general_key = hash_path(winner["path"])
    exact_matches = [
        container for container in page.containers if container.exact_key == exact_key
    ]
    return exact_matches or [
        container
        for container in page.containers
        if container.general_key == general_key
    ]
