"""Extract the main text of web pages using wrapper induction across pages of the same host.

Each host's pages are hash-partitioned into cohorts of bounded size, so a host of any size is
distributed across the cluster without sampling. Cohort templates are merged into one template per
host, and each page is aligned with it. Aggregates over all pages of the host then determine which
texts are boilerplate, which slot holds the article, and whether the pages are versions of one
article. These steps use outlines; the HTML is read once to build them and once more to extract
the selected blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.llm.articles import Page
from tellerlake.llm.corpus import store, stored_alone, sanitize_text
from tellerlake.llm.dom import Block, Node, parse_html
from tellerlake.llm.outlines import (
    HostTemplate,
    digest,
    hash_block_texts,
    hash_label_paths,
    serialize_tree,
    text_keys,
    unpack,
)
from tellerlake.llm.wrappers import BLOCK_PAGES, BLOCK_SHARE, Wrapper, text_length
from tellerlake.operators.lookup import lookup_join

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 32, cohort_bytes: int = 4 * 1024 * 1024
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article's ``text`` for every row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block collapses to one space,
    and blocks are joined with newlines. Null or empty ``html`` produces empty text. A page without
    a host is processed independently. Duplicate rows are all returned, but count only once
    towards the template.

    Pages are never truncated. Other columns are ignored; empty input returns no rows.

    Args:
        cohort_pages, cohort_bytes: Upper bounds on the average page count and HTML size per cohort.
    """
    fingerprint_input = F.concat_ws(
        " ", F.xxhash64("page_id", "url").cast("string"), "html"
    )
    keyed_df = pages.select(
        F.col("page_id").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        sanitize_text("html").alias("html"),
        F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias("host"),
    ).withColumn("lot", F.unhex(F.md5(fingerprint_input)))
    selected_df = _select_article_blocks(
        keyed_df.where(F.col("host") != ""), cohort_pages, cohort_bytes
    )
    return (
        keyed_df.join(selected_df.hint("merge"), "lot", "left")
        .select("page_id", "url", "html", "chosen")
        .mapInArrow(
            _extract_selected_text,
            keyed_df.select("page_id", "url").schema.add("text", "string"),
        )
    )


def extract_site_articles(html_pages: list[str]) -> list[str]:
    """Return the article text of each page in a small set of pages from one site."""
    trees = [parse_html(html) for html in html_pages]
    wrapper = Wrapper(trees)
    pages = [
        Page(
            tree,
            {run: wrapper.varying_blocks(run) for run in tree.walk() if run.blocks},
        )
        for tree in trees
    ]
    scores_by_slot = defaultdict(list)
    for page in pages:
        for node, score in page.scores.items():
            scores_by_slot[wrapper.slots[node]].append(score)
    mean_scores = {slot: fmean(scores) for slot, scores in scores_by_slot.items()}
    articles = [
        page.article(
            max(
                page.scores,
                key=lambda node: mean_scores[wrapper.slots[node]],
                default=None,
            )
        )
        for page in pages
    ]
    n_varying = sum(a.n_varying for a in articles)
    n_blocks = sum(a.n_blocks for a in articles)
    selected = (
        a.whole if _are_article_versions(n_varying, n_blocks) else a.own
        for a in articles
    )
    return ["\n".join(block.text for block in blocks) for blocks in selected]


def _are_article_versions(
    n_varying: int | Column, n_blocks: int | Column
) -> bool | Column:
    """Check whether the pages are versions of one article: under a third of the blocks vary."""
    return 3 * n_varying < n_blocks


@stored_alone
def _select_article_blocks(
    hosted: DataFrame, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Return the article's block indices (``chosen``) for each page fingerprint (``lot``)."""
    pages_df = _with_constants(_align_pages(hosted, cohort_pages, cohort_bytes))
    pages_df = pages_df.join(_select_best_slots(pages_df).hint("merge"), "lot", "left")
    articles_df = store(
        _flat_map(
            pages_df.select("host", "lot", "outline", "slots", "constants", "best"),
            _extract_article,
            "host string, lot binary, whole array<int>, own array<int>, "
            "n_blocks int, n_varying int",
        )
    )
    are_versions = _are_article_versions(F.sum("n_varying"), F.sum("n_blocks"))
    hosts_df = store(
        articles_df.groupBy("host").agg(are_versions.alias("are_versions"))
    )
    return lookup_join(articles_df, hosts_df, "host", "inner", spread_by="lot").select(
        "lot",
        F.when(F.col("are_versions"), F.col("whole"))
        .otherwise(F.col("own"))
        .alias("chosen"),
    )


@stored_alone
def _align_pages(hosted: DataFrame, cohort_pages: int, cohort_bytes: int) -> DataFrame:
    """Return each distinct page's ``outline``, its nodes' template ``slots`` and their ``texts``."""
    outlines_df = store(
        _flat_map(
            hosted.select("host", "lot", "html"),
            _build_outline,
            "host string, lot binary, bytes bigint, outline string, paths array<bigint>",
        )
    )
    cohorts_needed = F.greatest(
        F.count("*") / cohort_pages, F.sum("bytes") / cohort_bytes
    )
    hosts_df = store(
        outlines_df.groupBy("host").agg(F.ceil(cohorts_needed).alias("cohorts"))
    )
    unshared_paths_df = (
        outlines_df.select(
            F.xxhash64("lot").alias("draw"), F.explode("paths").alias("path")
        )
        .groupBy("path")
        .agg(F.min("draw").alias("draw"), F.max("draw").alias("last"))
        .where(F.col("draw") == F.col("last"))
        .groupBy("draw")
        .agg(F.collect_list("path").alias("lone"))
    )
    cohorts_df = store(
        lookup_join(outlines_df, hosts_df, "host", "inner", spread_by="lot")
        .withColumn("draw", F.xxhash64("lot"))
        .join(unshared_paths_df.hint("merge"), "draw", "left")
        .groupBy("host", F.pmod("draw", "cohorts").alias("cohort"))
        .agg(F.collect_set(F.struct("lot", "outline", "lone")).alias("pages"))
    )
    max_cohorts = hosts_df.agg(F.max("cohorts")).first()[0] or 1
    templates_df = _build_host_templates(cohorts_df, max_cohorts, max(cohort_pages, 2))
    cohorts_df = lookup_join(
        cohorts_df, templates_df, "host", "inner", spread_by="cohort"
    )
    return _flat_map(
        cohorts_df.select("host", "template", "pages"),
        _place,
        "host string, lot binary, outline string, slots array<bigint>, article bigint, "
        "texts array<struct<slot: bigint, key: bigint, is_run: boolean>>",
    )


@stored_alone
def _build_host_templates(
    cohorts: DataFrame, most_cohorts: int, at_once: int
) -> DataFrame:
    """Tree-reduce cohort templates to one ``template`` per host, with a fan-in of ``at_once``."""
    schema_ddl = "host string, cohort bigint, template string"
    templates_df = _flat_map(
        cohorts.select("host", "cohort", "pages"), _build_cohort_template, schema_ddl
    )
    n_merged = 1
    while n_merged < most_cohorts:
        grouped = templates_df.groupBy(
            "host", F.expr(f"cohort div {at_once}").alias("cohort")
        )
        sorted_templates = F.sort_array(F.collect_list("template")).alias("templates")
        templates_df = _flat_map(
            grouped.agg(sorted_templates), _merge_templates, schema_ddl
        )
        n_merged *= at_once
    return templates_df.drop("cohort")


@stored_alone
def _with_constants(pages: DataFrame) -> DataFrame:
    """Add each page's boilerplate keys as ``constants``, following ``Wrapper.varying_blocks``.

    Pages are deduplicated by article before counting, so that a repeated article is not
    misclassified as boilerplate.
    """
    counts_df = store(
        pages.groupBy("article")
        .agg(F.min_by("texts", "lot").alias("texts"))
        .select(F.inline("texts"))
        .groupBy("slot", "key", "is_run")
        .count()
    )
    count, is_run = F.col("count"), F.col("is_run")
    slot_stats_df = store(
        counts_df.where(is_run)
        .groupBy("slot")
        .agg(
            F.sum(count).alias("pages"),
            F.sum(F.when(count > 1, count)).alias("recurring"),
        )
        .where(F.col("pages") > 1)
    )
    is_boilerplate = F.when(is_run, 2 * F.col("recurring") > F.col("pages")).otherwise(
        (count >= BLOCK_PAGES) & (count >= BLOCK_SHARE * F.col("pages"))
    )
    recurring_df = lookup_join(
        counts_df.where(count > 1), slot_stats_df, "slot", "inner", spread_by="key"
    )
    boilerplate_df = store(recurring_df.where(is_boilerplate).select("key"))
    page_keys_df = pages.select("lot", F.explode("texts.key").alias("key"))
    page_boilerplate_df = (
        lookup_join(page_keys_df, boilerplate_df, "key", "semi", spread_by="lot")
        .groupBy("lot")
        .agg(F.collect_list("key").alias("constants"))
    )
    return pages.drop("article", "texts").join(
        page_boilerplate_df.hint("merge"), "lot", "left"
    )


@stored_alone
def _select_best_slots(pages: DataFrame) -> DataFrame:
    """Return each page's ``best`` slot by mean score across the host; ties go to the first."""
    scores_df = store(
        _flat_map(
            pages.select("lot", "outline", "slots", "constants"),
            _score_slots,
            "lot binary, slot bigint, place int, score double",
        )
    )
    # Use decimals for a deterministic result: a sum of doubles depends on row order.
    mean_score = F.avg(F.col("score").cast("decimal(28, 12)")).cast("double")
    mean_scores_df = store(scores_df.groupBy("slot").agg(mean_score.alias("mean")))
    return (
        lookup_join(scores_df, mean_scores_df, "slot", "inner", spread_by="lot")
        .groupBy("lot")
        .agg(F.max_by("slot", F.struct("mean", -F.col("place"))).alias("best"))
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Call ``func`` with the values of each row and return the yielded rows as a DataFrame."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*(column.to_pylist() for column in batch.columns))
            if output_rows := [row for values in input_rows for row in func(*values)]:
                yield pa.record_batch(
                    [list(column) for column in zip(*output_rows)], schema=arrow_schema
                )

    return df.mapInArrow(map_batches, schema)


def _build_outline(host: str, lot: bytes, html: str) -> Iterator[tuple]:
    tree = parse_html(html)
    hash_block_texts(tree)
    yield host, lot, len(html.encode()), serialize_tree(tree), list(
        set(hash_label_paths(host, tree).values())
    )


def _build_cohort_template(
    host: str, cohort: int, pages: list[dict]
) -> Iterator[tuple]:
    """Merge a cohort's pages into one template.

    Nodes whose path occurs on only one page of the host are pruned, as they need no shared slot.
    """
    trees = []
    for page in sorted(pages, key=lambda page: page["lot"]):
        trees.append(tree := unpack(page["outline"]))
        if unshared_paths := set(page["lone"] or ()):
            paths = hash_label_paths(host, tree)
            for node in paths:
                node.children = [
                    child
                    for child in node.children
                    if paths[child] not in unshared_paths
                ]
    yield host, cohort, serialize_tree(Wrapper(trees).typical_page())


def _merge_templates(host: str, cohort: int, templates: list[str]) -> Iterator[tuple]:
    yield host, cohort, serialize_tree(Wrapper(map(unpack, templates)).typical_page())


def _place(host: str, typical_page: str, pages: list[dict]) -> Iterator[tuple]:
    template = HostTemplate(host, unpack(typical_page))
    for page in pages:
        nodes = list(unpack(page["outline"]).walk())
        slots, texts = template.slots_of(nodes[0]), []
        runs = [node for node in nodes if node.blocks]
        for run in runs:
            run_key, block_keys = text_keys(slots[run], run)
            texts += [
                (slots[run], run_key, True),
                *((slots[run], key, False) for key in set(block_keys)),
            ]
        longest_run = max((run.blocks for run in runs), key=text_length, default=None)
        article_hash = digest(f"{host} {longest_run}")
        yield host, page["lot"], page["outline"], [
            slots[node] for node in nodes
        ], article_hash, texts


def _page(
    outline: str, slots: list[int], constants: list | None
) -> tuple[Page, dict[Node, int]]:
    tree = unpack(outline)
    boilerplate_keys = set(constants or ())
    varying_by_run = {}
    slot_by_node = dict(zip(tree.walk(), slots))
    for run in (node for node in slot_by_node if node.blocks):
        varying_by_run[run] = run.blocks
        if boilerplate_keys:
            run_key, block_keys = text_keys(slot_by_node[run], run)
            varying_blocks = [
                block
                for block, key in zip(run.blocks, block_keys)
                if key not in boilerplate_keys
            ]
            varying_by_run[run] = [] if run_key in boilerplate_keys else varying_blocks
    return Page(tree, varying_by_run), slot_by_node


def _score_slots(
    lot: bytes, outline: str, slots: list[int], constants: list | None
) -> Iterator[tuple]:
    page, slot_by_node = _page(outline, slots, constants)
    for position, (node, score) in enumerate(page.scores.items()):
        yield lot, slot_by_node[node], position, score


def _extract_article(
    host: str,
    lot: bytes,
    outline: str,
    slots: list[int],
    constants: list | None,
    best: int | None,
) -> Iterator[tuple]:
    page, slot_by_node = _page(outline, slots, constants)
    article = page.article(
        next((node for node in page.scores if slot_by_node[node] == best), None)
    )
    blocks = (block for node in slot_by_node for block in node.blocks)
    index_by_block: dict[Block, int] = {block: i for i, block in enumerate(blocks)}
    all_indices, own_indices = (
        [index_by_block[block] for block in selection]
        for selection in (article.whole, article.own)
    )
    yield host, lot, all_indices, own_indices, article.n_blocks, article.n_varying


def _extract_selected_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def extract_text(html: str, block_indices: list[int] | None) -> str:
        if block_indices is None:
            return extract_site_articles([html])[0]
        blocks = [block for node in parse_html(html).walk() for block in node.blocks]
        return "\n".join(blocks[i].text for i in block_indices)

    for batch in batches:
        texts = list(
            map(extract_text, batch["html"].to_pylist(), batch["chosen"].to_pylist())
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
