"""Detect benchmark items in training documents, even when their sentences are reordered.

A seed is an n-gram of ``min_match`` words. Documents are joined with items on shared seeds, and
each candidate pair is tiled greedily: the longest common runs are marked one after another, in any
text order. An item has leaked if the tiles cover enough of it, or one is too long to be chance.

Texts are read once and never shuffled. A size-bounded Bloom filter of the benchmark's seeds reduces
each document to the few words that could be part of a tile, and only those are passed downstream.

Many items share an instruction that is long enough to count as a leak of each. This boilerplate is
tiled once, as a template, and such items are joined with documents only on non-boilerplate words.
"""

import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.batches import (
    Columns,
    select_document_texts,
    to_list_array,
    map_batches,
)
from foldwise.llm.frames import digest, join_on_keys, null_to_empty, stage
from foldwise.llm.tiling import find_greedy_tiles
from foldwise.llm.words import TokenizedTexts, hash_windows
from foldwise.operators.joins import lookup

# A match of this many consecutive words counts as a quotation, regardless of item length.
LONG_MATCH_WORDS = 13
MAX_SIEVE_BITS = 1 << 28
BLOOM_BITS_PER_SEED = 256
# A seed in more items than this is boilerplate, such as an instruction shared by every question.
BOILERPLATE_ITEM_THRESHOLD = 8
_FRAGMENTS_SCHEMA = "doc_id long, digest binary, doc_words array<long>, places array<long>, seeds array<long>"
_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
_TILED_SCHEMA = (
    "digest binary, item_id long, template long, is_template boolean, enough long, covered long, "
    f"coverage double, tiles {_TILES_TYPE}"
)


def _compute_seed_hashes(
    texts: pa.Array, min_match: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a batch and return its words, word hashes, seed start indices and seed hashes."""
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()
    ]
    words = TokenizedTexts.alphanumeric(pa.array(normalized, pa.large_string()))
    hashes = words.hashes()
    text_indices = words.owners()
    seeds = hash_windows(hashes, min_match)
    starts = np.flatnonzero(text_indices[: len(seeds)] == text_indices[min_match - 1 :])
    return words, hashes, starts, seeds[starts]


def _hash_item_batch(batch: pa.RecordBatch, min_match: int) -> Columns:
    words, hashes, starts, seeds = _compute_seed_hashes(batch["text"], min_match)
    return {
        "item_words": to_list_array(words.bounds, hashes.view(np.int64)),
        "seeds": to_list_array(
            np.searchsorted(starts, words.bounds), seeds.view(np.int64)
        ),
    }


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds. Saturation adds false positives, never false negatives."""
    target_bits = min(max(seeds.count(), 1) * BLOOM_BITS_PER_SEED, MAX_SIEVE_BITS)
    n_bits = 1 << (target_bits - 1).bit_length()
    hash_halves = F.explode(F.array("seed", F.shiftrightunsigned("seed", 32))).alias(
        "half"
    )
    cells = (
        seeds.select(hash_halves)
        .groupBy(F.expr(f"(half & {n_bits - 1}) div 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(half & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, "<i8")
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter.view(np.uint8)


def _extract_candidate_fragments(
    batch: pa.RecordBatch, sieve: Broadcast, min_match: int
) -> Columns:
    """Return each text's seeds that pass the Bloom filter, with their words and word positions."""
    words, hashes, starts, seeds = _compute_seed_hashes(batch["text"], min_match)
    for shift in (0, 32):
        bit = (seeds >> shift).view(np.int64) & (8 * len(sieve.value) - 1)
        is_hit = sieve.value[bit >> 3] >> (bit & 7) & 1 > 0
        starts, seeds = starts[is_hit], seeds[is_hit]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[starts[:, None] + np.arange(min_match)] = True
    covered_indices = np.flatnonzero(is_covered)
    offsets = np.searchsorted(covered_indices, words.bounds)
    return {
        "doc_words": to_list_array(offsets, hashes[covered_indices].view(np.int64)),
        "places": to_list_array(
            offsets, covered_indices - np.repeat(words.bounds[:-1], np.diff(offsets))
        ),
        "seeds": to_list_array(
            np.searchsorted(starts, words.bounds), seeds.view(np.int64)
        ),
    }


def _explode_seeds(items: DataFrame) -> DataFrame:
    """Return one row per seed and position. Templates only have their boilerplate seeds."""
    exploded_seeds = F.posexplode("seeds").alias("place", "seed")
    is_member = F.expr("template IS NOT NULL AND stock IS NULL AS is_member")
    return items.select("item", "needed", is_member, exploded_seeds).filter(
        "seed IS NOT NULL"
    )


def _find_boilerplate_seeds(seeds: DataFrame) -> DataFrame:
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    return lookup(
        seeds,
        item_counts.filter(F.col("items") > BOILERPLATE_ITEM_THRESHOLD),
        ["seed"],
        "inner",
    )


def _with_templates(items: DataFrame, min_match: int) -> DataFrame:
    """Assign each item its ``template``, if any, and append one row per template.

    Items share a template if their boilerplate alone could count as a leak and is identical across
    many items. A template's row copies its shortest item, with the boilerplate word positions in
    ``stock``.
    """
    signature_sql = "transform(stock, (word, n) -> (item_words[word], word - get(stock, n - 1) > 1))"
    positions_sql = f"array_distinct(flatten(transform(starts, p -> sequence(p, p + {min_match - 1}))))"
    candidates = (
        _find_boilerplate_seeds(_explode_seeds(items))
        .groupBy("item")
        .agg(F.sort_array(F.collect_set("place")).alias("starts"))
        .join(items, "item")
        .withColumn("stock", F.expr(positions_sql))
        .filter("size(stock) >= needed")
    )
    candidates = stage(
        candidates.withColumn("template", F.expr(f"xxhash64({signature_sql})"))
    )
    if candidates.isEmpty():
        return items
    boilerplate_seeds_sql = "transform(seeds, (seed, place) -> IF(array_contains(starts, place), seed, NULL))"
    shortest_item = F.min_by(
        F.struct("*"), F.struct(F.size("item_words"), "item_id", "item_words")
    )
    templates = (
        candidates.groupBy("template")
        .agg(F.count("*").alias("n_items"), shortest_item.alias("shortest"))
        .filter(F.col("n_items") > BOILERPLATE_ITEM_THRESHOLD)
        .select("shortest.*")
        .withColumns(
            {"seeds": F.expr(boilerplate_seeds_sql), "item": -1 - F.col("item")}
        )
    )
    members = candidates.select("item", "template").join(
        templates.select("template"), "template"
    )
    labelled_items = items.drop("template").join(members, "item", "left")
    return stage(labelled_items.unionByName(templates.drop("starts")))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, percent: int, long_match: int
) -> DataFrame:
    """Return distinct items and templates, with the coverage threshold in words as ``enough``."""
    if min(min_match, long_match) < 1 or not 0 < percent <= 100:
        raise ValueError(
            "long_match and min_match must be positive, and percent 1 to 100"
        )
    distinct_items = benchmark.select(
        benchmark["item_id"].cast("long"), null_to_empty("text")
    ).distinct()
    schema = "item_id long, item_words array<long>, seeds array<long>"
    items = stage(
        map_batches(
            distinct_items, partial(_hash_item_batch, min_match=min_match), schema
        )
        .withColumn("item", F.monotonically_increasing_id())
        .withColumn("enough", F.expr(f"(size(item_words) * {percent}L + 99) div 100"))
        .withColumn("needed", F.least("enough", F.lit(long_match)))
        .selectExpr(
            "*", "bigint(NULL) AS template", "CAST(NULL AS ARRAY<INT>) AS stock"
        )
    )
    return _with_templates(items, min_match)


def _select_probe_seeds(seeds: DataFrame, min_match: int) -> DataFrame:
    """Select the seeds used as each item's join keys, and count its ``unprobed`` words.

    Joining on boilerplate would pair many items with many documents. Fewer than ``needed`` words
    cannot form a leak alone, so up to ``needed - 1`` of an item's most frequent words can be
    skipped without missing a leak. Boilerplate words covered by a template are also skipped.
    """
    boilerplate_seeds = _find_boilerplate_seeds(seeds)
    word_positions = F.sequence("place", F.col("place") + (min_match - 1))
    frequency_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("items"), "word")
    )
    skipped_words = (
        boilerplate_seeds.withColumn("word", F.explode(word_positions))
        .groupBy("item", "needed", "is_member", "word")
        .agg(F.max("items").alias("items"))
        .withColumn("order", frequency_rank)
        .filter("`order` < needed OR is_member")
        .groupBy("item")
        .agg(F.collect_list("word").alias("skipped"))
    )
    joined = seeds.join(skipped_words, "item", "left").withColumn(
        "skipped", F.nvl("skipped", F.array())
    )
    probe_seeds = joined.filter(F.size(F.array_except(word_positions, "skipped")) > 0)
    return probe_seeds.groupBy(
        "seed", "item", "needed", F.size("skipped").alias("unprobed")
    ).count()


def _compute_tiles(batch: pa.RecordBatch, min_match: int) -> Columns:
    tiles_per_row, cache = [], {}
    inputs = batch.select(["item_words", "stock", "doc_words", "places"])
    columns = (column.to_numpy(zero_copy_only=False) for column in inputs.columns)
    for item_words, boilerplate_positions, doc_words, positions in zip(
        *columns, strict=True
    ):
        # Non-matching sentinels replace words outside the template or dropped by the Bloom filter.
        if boilerplate_positions is not None:
            item_words = np.where(
                np.isin(np.arange(len(item_words)), boilerplate_positions),
                item_words,
                1,
            )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_words, positions = np.insert(doc_words, gaps, 0), np.insert(
            positions, gaps, -1
        )
        if (key := (item_words.tobytes(), doc_words.tobytes())) not in cache:
            cache[key] = find_greedy_tiles(
                item_words.view(np.uint64), doc_words.view(np.uint64), min_match
            )
        tiles_per_row.append(
            sorted(
                t._replace(doc_start=int(positions[t.doc_start])) for t in cache[key]
            )
        )
    covered = np.array([sum(tile.length for tile in tiles) for tiles in tiles_per_row])
    coverage = covered / batch["item_words"].value_lengths().to_numpy()
    return {"tiles": tiles_per_row, "covered": covered, "coverage": coverage}


def _scan_for_matches(
    docs: DataFrame, items: DataFrame, min_match: int, long_match: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's text ``digest``, and the items and templates found per distinct text."""
    seeds = _explode_seeds(items)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))

    texts = select_document_texts(docs).withColumn("digest", digest("text"))
    extract_fragments = partial(
        _extract_candidate_fragments, sieve=bloom_filter, min_match=min_match
    )
    scanned = stage(map_batches(texts, extract_fragments, _FRAGMENTS_SCHEMA))
    bloom_filter.unpersist()
    fragments = (
        scanned.filter("size(seeds) > 0").drop("doc_id").dropDuplicates(["digest"])
    )

    doc_seeds = fragments.select(
        "digest", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = (
        lookup(doc_seeds, _select_probe_seeds(seeds, min_match), ["seed"], "inner")
        .groupBy("digest", "item", "needed", "unprobed")
        .agg((F.sum("count") * min_match).alias("within_reach"))
        .filter("unprobed + within_reach >= needed")
        .join(fragments.drop("seeds"), "digest")
        .join(items.drop("seeds", "needed"), "item")
        .withColumn("is_template", F.isnotnull("stock"))
    )
    tiled = map_batches(
        candidate_pairs, partial(_compute_tiles, min_match=min_match), _TILED_SCHEMA
    )
    flagged = tiled.withColumn(
        "is_quoted", F.exists("tiles", lambda t: t.length >= long_match)
    )
    return scanned.select("doc_id", "digest"), flagged.filter(
        "covered >= enough OR is_quoted"
    )


def _aggregate_leaks_by_digest(leaks: DataFrame, items: DataFrame) -> DataFrame:
    """Collect ``leaks`` and ``stock_leaks`` per ``digest``; ``n_items`` counts items in either."""
    members = items.filter("template IS NOT NULL AND stock IS NULL")
    by_template = members.groupBy("template", "enough").count().groupBy("template")
    threshold_counts = by_template.agg(
        F.collect_list(F.struct("enough", "count")).alias("sizes")
    )
    n_leaked_sql = "aggregate(sizes, 0L, (n, s) -> n + IF(is_quoted OR s.enough <= covered, s.count, 0))"
    template_fields_sql = (
        f"template, {n_leaked_sql} AS n_items, covered, is_quoted, coverage, tiles"
    )
    aggregated = (
        lookup(leaks, threshold_counts, ["template"])
        .groupBy("digest")
        .agg(
            F.expr(
                "collect_list(IF(is_template, NULL, (item_id, coverage, tiles))) AS leaks"
            ),
            F.expr("collect_list(IF(is_template, NULL, (template, enough))) AS listed"),
            F.expr(
                f"collect_list(IF(is_template, ({template_fields_sql}), NULL)) AS stock_leaks"
            ),
        )
    )
    uncounted_items_sql = """filter(listed, item -> NOT exists(stock_leaks, own ->
        own.template <=> item.template AND (own.is_quoted OR item.enough <= own.covered)))"""
    return aggregated.selectExpr(
        "digest",
        f"aggregate(stock_leaks, bigint(size({uncounted_items_sql})), (n, own) -> n + own.n_items) AS n_items",
        *(f"sort_array({name}) AS {name}" for name in ("leaks", "stock_leaks")),
    )


def get_template_items(
    benchmark: DataFrame,
    min_match: int = 4,
    percent: int = 50,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Return ``template``, ``item_id`` and ``enough`` for the items summarised in ``stock_leaks``.

    A template leak applies to one of its items if it ``is_quoted`` or ``covered >= enough``.
    """
    items = _prepare_benchmark_items(benchmark, min_match, percent, long_match)
    members = items.filter("template IS NOT NULL AND stock IS NULL")
    return members.select("template", "item_id", "enough")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    percent: int = 50,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``coverage`` and leak details per row.

    An item (``item_id``, ``text``) has leaked into a document if tiles of at least ``min_match``
    words cover ``percent`` of its words, or if one tile has ``long_match`` words. Case, punctuation
    and whitespace are ignored. ``leaks`` lists each such item with its coverage and tiles, whose
    starts are zero-based word offsets. The document's ``coverage`` is the maximum, or 0 if clean.

    Items that leak through shared boilerplate are not listed individually. ``stock_leaks`` holds
    their template and count, and ``get_template_items`` returns their ids. ``stock_only`` is true
    if only boilerplate has leaked.

    Null texts are treated as empty. A document or item with fewer than ``min_match`` words never
    matches, as such short matches occur by chance; ``n_unchecked_items`` counts those items, and a
    lower ``min_match`` finds them. Matching uses only the text, so ids may be null or duplicated
    and extra columns are ignored; duplicate items count once. Very long texts are read in full, so
    memory use grows with text length. With an empty benchmark all documents are clean, and empty
    ``docs`` returns no rows.
    """
    items = _prepare_benchmark_items(benchmark, min_match, percent, long_match)
    n_unchecked = items.filter(F.size("item_words").between(1, min_match - 1)).count()
    doc_digests, leaks = _scan_for_matches(docs, items, min_match, long_match)
    item_leaks, template_leaks = (
        F.nvl(name, F.array()) for name in ("leaks", "stock_leaks")
    )
    return lookup(
        doc_digests, _aggregate_leaks_by_digest(leaks, items), ["digest"]
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull(
            F.array_max(F.concat(item_leaks.coverage, template_leaks.coverage))
        ).alias("coverage"),
        item_leaks.alias("leaks"),
        template_leaks.alias("stock_leaks"),
        ((F.size(template_leaks) > 0) & (F.size(item_leaks) == 0)).alias("stock_only"),
        F.lit(n_unchecked).alias("n_unchecked_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    percent: int = 50,
    long_match: int = LONG_MATCH_WORDS,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag as contaminated, preserving all columns."""
    _, leaks = _scan_for_matches(
        docs,
        _prepare_benchmark_items(benchmark, min_match, percent, long_match),
        min_match,
        long_match,
    )
    contaminated_digests = stage(leaks.select("digest").distinct())
    return join_on_keys(
        docs,
        contaminated_digests,
        {"digest": digest(null_to_empty("text"))},
        "left_anti",
    )
