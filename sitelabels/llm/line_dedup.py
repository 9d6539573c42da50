"""Exact and near-duplicate line removal, using only built-in Spark operations.

Near duplicates are found with a segment-partition similarity join (Li et al., "Pass-Join", 2011). A line allowed
k edits is split into k + 1 segments, so any near duplicate contains one of them unchanged at almost the same offset.
Segment boundaries depend on the length class rather than the exact length, and a pair is matched in the class of
the longer line, so each line joins only one or two classes.

The join first runs on hashes alone, and text is fetched only for lines that share a segment. Near duplicates share
many segments, so the smallest buckets are reduced to distinct pairs, and in large buckets each line is compared with
the first entry before any other. Oversized buckets are stripped of their common prefix and suffix and split again.

Replacing one word can exceed a line's edit threshold, so those duplicates are also detected using word hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    nest_document,
    identity,
    update_char_count,
    unnest_document,
    text_or_empty,
)
from sitelabels.llm.edit_distance import (
    MAX_EDITS,
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    character_histogram,
    common_prefix_length,
    histogram_distance,
    last_utf8_bytes,
    is_within_edit_distance,
)
from sitelabels.llm.expressions import let
from sitelabels.operators.hot_groups import join_group_summary
from sitelabels.sources.workspace import stage, staged_meanwhile

_PLACE = [*DOC_KEY_COLUMNS, "line_no"]
# Lines are treated as identical when both of these 64-bit hashes match.
_DIGEST = ["digest_1", "digest_2"]
# For buckets up to this size, verifying every candidate is cheaper than computing sketches.
_UNSKETCHED_ENTRIES = 4
# For buckets up to this size, a separate check against the first entry saves less than re-verifying the misses costs.
_UNTRIED_ENTRIES = 16
# Probes are several times larger than their source text, so they are joined in this many sequential passes.
_PASSES = 3
# A hash join avoids sorting the probes but cannot spill, so each task is limited to roughly this many entries.
_HASHED_ENTRIES = 500_000
# Hot buckets that would overload a task are detected from a sample. This affects performance only, never the result.
_SAMPLED_LINES = 20_000
_FREQUENT_PROBES = 64
_FREQUENT_BUCKETS = 1000
# Above this edit threshold, sketches rarely distinguish unrelated lines from near duplicates.
_SKETCHED_EDITS = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that determine when two lines are duplicates.

    Two lines may differ by one edit per `chars_per_edit` characters of the shorter line, or by a single word.

    Attributes:
        max_edits: Maximum code point insertions, deletions and substitutions for any line length, from 0 to 14.
        min_near_chars: Shorter lines must match exactly, since a few edits would make any two of them similar.
        bucket_limit: Buckets with more entries and more probes than this are split. Affects performance only.
        min_edits: Minimum edit threshold, which applies to short lines. Capped by `max_edits`.
        chars_per_edit: Number of characters per allowed edit. A value of 20 requires 95% similarity.
        min_near_words: Minimum word count at which one word may be replaced regardless of edit distance.
            None disables this check.
    """

    max_edits: int = MAX_EDITS
    min_near_chars: int = 20
    bucket_limit: int = 4096
    min_edits: int = 2
    chars_per_edit: int = 20
    min_near_words: int | None = 12

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits <= MAX_EDITS:
            raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
        if self.chars_per_edit < 1:
            raise ValueError("chars_per_edit must be at least 1")

    def edits_for(self, length: Column) -> Column:
        """Return the edit threshold for a pair whose shorter line has the given length."""
        scaled_edits = (length / self.chars_per_edit).cast("int")
        return F.least(
            F.greatest(scaled_edits, F.lit(self.min_edits)), F.lit(self.max_edits)
        )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove from `text` every line that duplicates an earlier line, within or across documents.

    Lines are split on line feeds and compared against the original input, so a line is removed even if its only
    match is also removed. Lines without words are always kept. Null text stays null and text may become empty, but
    no rows are dropped. Null ids sort last, texts sharing an id are ordered by hash, and duplicate rows get the same
    result. Lines are compared in full regardless of length, and empty input gives empty output. `n_chars` is
    recomputed; all other columns are unchanged.
    """
    return update_char_count(
        unnest_document(
            _remove_duplicate_lines(docs, config), {"text": F.col("remaining")}
        )
    )


def report_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Report the changes that `drop_duplicate_lines` makes to each row.

    Returns:
        `doc_id`, `n_lines` (0 for null text), `removed_lines` (zero-based line numbers) and the deduplicated `text`.
    """
    return _remove_duplicate_lines(docs.select("doc_id", "text"), config).selectExpr(
        "document.doc_id AS doc_id",
        "coalesce(array_size(split(document.text, '\\n')), 0) AS n_lines",
        "coalesce(copies, array()) AS removed_lines",
        "remaining AS text",
    )


def _remove_duplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each `document` with its duplicate line numbers (`copies`, null if none) and its `remaining` text."""
    duplicates = (
        _find_duplicate_lines(docs, config)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.expr("sort_array(collect_set(line_no)) AS copies"))
    )
    # Staging releases the duplicate search's shuffle data before the documents are shuffled.
    joined = join_group_summary(
        nest_document(docs, *identity()),
        stage(duplicates, "copies"),
        DOC_KEY_COLUMNS,
        "left",
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "copies"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("document.text").cast("string")
    deduped_text = F.when(F.isnull("copies"), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    return joined.withColumn("remaining", deduped_text)


def _find_duplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the document key and `line_no` of each line that duplicates an earlier one. Rows may repeat."""
    lines = (
        docs.select(*identity(), text_or_empty().alias("text"))
        .select(
            *DOC_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(_has_word(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _DIGEST})
    )

    # Collapse exact duplicates to their first occurrence so that each distinct line enters the join once.
    distinct_lines = lines.groupBy(*_DIGEST).agg(
        F.min(F.struct(*_PLACE, "line")).alias("first"),
        F.expr("count(*) > 1 AS repeated"),
    )
    distinct_lines = _with_char_codes(
        _with_half_hashes(
            distinct_lines.select(*_DIGEST, "repeated", "first.*"),
            config.min_near_words,
        )
    )

    # An ASCII line is identical to its `codes`, so avoid storing it twice.
    with staged_meanwhile(
        distinct_lines.withColumn(
            "line", F.when(_has_multibyte_chars(), F.col("line"))
        ),
        "lines",
    ) as staged_lines:
        first_occurrences = staged_lines.filter("repeated").select(
            *_DIGEST, F.struct(*_PLACE).alias("first")
        )
        exact_duplicates = lines.join(first_occurrences, _DIGEST).filter(
            F.struct(*_PLACE) > F.col("first")
        )
        duplicate_dfs = [stage(exact_duplicates.select(*_PLACE), "equal")]

        eligible_lines = staged_lines.filter(F.col("length") >= config.min_near_chars)
        bucket_hits = _find_candidate_buckets(eligible_lines, config)
        candidate_keys = stage(
            _select_candidate_lines(bucket_hits, _find_shared_halves(eligible_lines)),
            "wanted",
        )
        texts = eligible_lines.selectExpr(
            *_PLACE, "digest_1", "coalesce(line, string(codes)) AS line"
        )
        candidates = stage(texts.join(candidate_keys, "digest_1"), "fetched")

    duplicate_dfs += [
        _find_one_word_variants(candidates),
        _find_pairwise_duplicates(bucket_hits, candidates, config),
    ]
    members = stage(_expand_large_buckets(candidates, config), "segments")
    while True:
        matched, unresolved = _match_first_entry(members, config)
        duplicate_dfs += [
            matched,
            _filter_with_earlier_match(unresolved.filter("rest IS NULL"), config),
        ]
        if members.filter("rest IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, (df.select(*_PLACE) for df in duplicate_dfs))
        members = stage(
            _split_large_buckets(
                _strip_common_affixes(unresolved.filter("rest IS NOT NULL")), config
            ),
            "segments",
        )


def _has_word(line: Column) -> Column:
    """Check whether a line contains a word. Most lines start with one and skip the regex."""
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _with_char_codes(lines: DataFrame) -> DataFrame:
    """Add each line's `length` and its `codes`, the last UTF-8 byte of each character.

    Codes are fixed-width, so they can be sliced at any offset without scanning from the start.
    """
    line = F.col("line")
    codes = F.when(
        _has_multibyte_chars(), F.encode(last_utf8_bytes(line), "ISO-8859-1")
    ).otherwise(line.cast("binary"))
    return lines.withColumn("length", F.length("line")).withColumn("codes", codes)


def _has_multibyte_chars() -> Column:
    return F.octet_length("line") > F.col("length")


def _normalize_whitespace(line: Column) -> Column:
    """Join the words of a line with single spaces. Most lines are already normalized and skip the regex."""
    needs_normalizing = reduce(
        lambda acc, other: acc | other, map(line.contains, ("  ", *"\t\x0b\x0c\r"))
    )
    return F.trim(
        F.when(
            needs_normalizing,
            F.array_join(F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0), " "),
        ).otherwise(line)
    )


def _with_half_hashes(lines: DataFrame, min_words: int | None) -> DataFrame:
    """Add `halves`, the hashes of the first and second half of the words, or null if there are too few words."""
    n_words = F.col("n_words")
    with_word_counts = lines.withColumn(
        "spaced", _normalize_whitespace(F.col("line"))
    ).withColumn(
        "n_words",
        F.expr("octet_length(spaced) - octet_length(replace(spaced, ' ', '')) + 1"),
    )
    halves = (
        F.expr(f"substring_index(spaced, ' ', shiftright(n_words, 1) - {offset})")
        for offset in (0, "n_words")
    )
    half_hashes = F.array(
        *(F.xxhash64(F.lit(side), n_words, half) for side, half in enumerate(halves))
    )
    has_min_words = F.lit(False) if min_words is None else n_words >= min_words
    return with_word_counts.withColumn(
        "halves", F.when(has_min_words, half_hashes)
    ).drop("spaced", "n_words")


def _find_shared_halves(lines: DataFrame) -> DataFrame:
    """Return `digest_1` and `side` for each half of a line whose hash matches that of another line."""
    halves = lines.select("digest_1", F.posexplode("halves").alias("side", "half"))
    return join_group_summary(
        halves, halves.groupBy("half").count().filter("count > 1"), ["half"]
    ).select("digest_1", "side")


def _find_one_word_variants(candidates: DataFrame) -> DataFrame:
    """Return the lines that differ from an earlier line in at most one word position.

    Such a pair has one half in common, so lines with a shared half get a leave-one-out hash for each word of the
    other half.
    """
    words = F.col("words")
    midpoint = F.shiftright(F.size(words), 1)

    def hash_leave_one_out(name: str) -> Column:
        def combine_hashes(word_hashes: Column) -> Column:
            line_hash = F.aggregate(
                word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
            )
            return let(
                line_hash,
                lambda combined: F.transform(
                    word_hashes, lambda x, i: F.xxhash64(i, combined.bitwiseXOR(x))
                ),
            )

        return let(
            F.transform(words, lambda word, i: F.xxhash64(F.lit(name), i, word)),
            combine_hashes,
        ).alias(name)

    variants = (
        candidates.filter("size(sides) > 0")
        .withColumn("words", F.regexp_extract_all("line", F.lit(WORD_PATTERN), 0))
        .select(
            *_PLACE,
            "sides",
            midpoint.alias("middle"),
            *map(hash_leave_one_out, _DIGEST),
        )
        .select(
            *_PLACE,
            "sides",
            "middle",
            F.posexplode(F.arrays_zip(*_DIGEST)).alias("gap", "digests"),
        )
        .filter("array_contains(sides, int(gap < middle))")
    )
    variants = stage(variants.select(*_PLACE, "digests.*"), "words")
    first_occurrences = variants.groupBy(*_DIGEST).agg(
        F.min(F.struct(*_PLACE)).alias("first"), F.expr("count(*) > 1 AS shared")
    )
    return join_group_summary(
        variants, first_occurrences.filter("shared"), _DIGEST
    ).filter(F.struct(*_PLACE) > F.col("first"))


def _explode_segments(rows: DataFrame, text: str, parent_bucket: Column) -> DataFrame:
    """Explode each text into its probe substrings, with `bucket`, `start`, `width` and an `indexed` flag.

    A text probes every `length_class` within `edits` of its length, each segmented to tolerate that many edits.
    At least one unchanged segment has no more edits than segments before it, and likewise after it. Segments are
    therefore anchored to the nearer end, and the n-th segment from that end shifts by less than n.
    """
    length, length_class, edits, segment_no, width = map(
        F.col, ("length", "length_class", "edits", "number", "width")
    )
    min_length = F.greatest(length - edits, F.lit(0))
    lengths = F.sequence(
        _length_class(min_length), length + edits, _length_class_size(min_length)
    )
    max_shift = F.least(segment_no, edits - segment_no)
    base_start = F.when(2 * segment_no <= edits, segment_no * width).otherwise(
        length - (edits + 1 - segment_no) * width
    )
    window_start = F.greatest(base_start - max_shift, F.lit(0))
    offset = F.col("offset")
    max_offset = F.length("window") - width
    return (
        rows.withColumn("length", F.length(text))
        .withColumn(
            "length_class",
            F.explode(F.array_distinct(F.transform(lengths, _length_class))),
        )
        .withColumn("width", (length_class / (edits + 1)).cast("int"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), edits)))
        .withColumn(
            "window",
            F.substring(
                text, window_start + 1, base_start + max_shift + width - window_start
            ),
        )
        .withColumn(
            "offset",
            F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset))),
        )
        .withColumn("start", window_start + offset)
        .withColumn(
            "indexed",
            (F.col("start") == base_start) & (length_class == _length_class(length)),
        )
        .withColumn(
            "bucket",
            F.xxhash64(
                parent_bucket,
                length_class,
                segment_no,
                F.substring("window", offset + 1, width),
            ),
        )
    )


def _length_class(length: Column) -> Column:
    """Round a length down to three significant bits."""
    return length - length % _length_class_size(length)


def _length_class_size(length: Column) -> Column:
    """Return the number of distinct lengths in this length's class."""
    return F.call_function(
        "shiftleft",
        F.lit(1),
        F.greatest(F.log2(length + 0.5).cast("int") - 2, F.lit(0)),
    )


def _explode_line_segments(
    lines: DataFrame, config: LineDedupConfig, moved: bool = True
) -> DataFrame:
    """Explode each line into the segments used as join keys, with `bucket`, `start`, `width` and an `in_place` flag.

    Each length class is segmented for the edit threshold of its longest line. Reading from the nearer end, split
    the alignment of two lines wherever the leading line completes a segment. Some n-th piece is then unchanged,
    unshifted in one line, and shifted toward that end by less than n in the other. The shifted segments that
    `moved` enables are therefore generated in that direction only.

    Segments are taken alternately from both ends, and a line emits only one more than its own edit threshold.
    """
    length, length_class, edits, segment_no, width = map(
        F.col, ("length", "length_class", "edits", "number", "width")
    )
    start = F.col("start")
    shift = F.col("shift")
    side_index = F.shiftright(segment_no, 1)
    lengths = F.sequence(
        _length_class(length),
        length + config.edits_for(length),
        _length_class_size(length),
    )
    shifts = F.explode(F.sequence(F.lit(0), side_index)) if moved else F.lit(0)
    right_anchored_start = length - (side_index + 1) * width + shift
    return (
        lines.withColumn("length_class", F.explode(lengths))
        .filter(length_class == _length_class(length_class))
        .withColumn(
            "edits",
            config.edits_for(length_class + _length_class_size(length_class) - 1),
        )
        .withColumn("width", (length_class / (edits + 1)).cast("int"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), config.edits_for(length))))
        .withColumn("shift", shifts)
        .withColumn(
            "start",
            F.when(segment_no % 2 == 0, side_index * width - shift).otherwise(
                right_anchored_start
            ),
        )
        .filter(start.between(0, length - width))
        .withColumn("in_place", shift == 0)
        .withColumn(
            "bucket",
            F.xxhash64(
                length_class, segment_no, F.substring("codes", start + 1, width)
            ),
        )
    )


def _find_candidate_buckets(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each `bucket` a line shares with another, its count of `entries`, and their digests (`met`) if at most two.

    Index entries are the unshifted segments. Lines are keyed by `digest_1` alone, as a hash collision only adds
    candidates. Each entry is shuffled once and reused for both indexing and probing. Spark cannot split skewed
    partitions in such a join, so hot buckets go through a separate join that it can split.
    """
    n_passes = min(_PASSES, config.max_edits + 1)
    n_lines = lines.count()
    min_partitions = (
        n_lines * (config.max_edits + 1) // (n_passes * _HASHED_ENTRIES) + 1
    )
    n_partitions = max(
        min_partitions, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Filtering on `codes` makes Spark load the column once per line instead of once per segment.
    lines = lines.filter(F.octet_length("codes") > 0)
    is_hot = _is_hot_bucket(
        lines.filter(F.col("digest_1") % (n_lines // _SAMPLED_LINES + 1) == 0), config
    )

    def build_index(entries: DataFrame) -> DataFrame:
        return entries.groupBy("bucket").agg(
            F.count("*").alias("entries"),
            F.min("digest_1").alias("lowest"),
            F.max("digest_1").alias("highest"),
        )

    def repartition_cold_buckets(segments: DataFrame) -> DataFrame:
        return (
            segments.filter(~is_hot)
            .select("bucket", "digest_1")
            .repartition(n_partitions, "bucket")
        )

    def run_pass(pass_no: int) -> DataFrame:
        in_pass = F.col("number") % _PASSES == pass_no
        entries = _explode_line_segments(lines, config, moved=False).filter(in_pass)
        probes = _explode_line_segments(lines, config).filter(in_pass)
        unshifted = repartition_cold_buckets(entries)
        shifted = repartition_cold_buckets(probes.filter("NOT in_place"))
        cold_hits = unshifted.union(shifted).join(
            build_index(unshifted).hint("shuffle_hash"), "bucket"
        )
        hot_hits = join_group_summary(
            probes.filter(is_hot), build_index(entries.filter(is_hot)), ["bucket"]
        )
        hits = cold_hits.union(hot_hits.select(cold_hits.columns)).filter(
            "entries > 1 OR lowest != digest_1"
        )
        entry_digests = F.expr(
            "if(entries <= 2, array_distinct(array(lowest, highest)), NULL) AS met"
        )
        return stage(
            hits.select("digest_1", "bucket", "entries", entry_digests), "buckets"
        )

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _is_hot_bucket(sample: DataFrame, config: LineDedupConfig) -> Column:
    """Check whether `bucket` is among the most frequently probed buckets in the sample."""
    probe_counts = (
        _explode_line_segments(sample, config)
        .groupBy("bucket")
        .count()
        .filter(F.col("count") >= _FREQUENT_PROBES)
    )
    hot_buckets = probe_counts.orderBy(F.desc("count")).take(_FREQUENT_BUCKETS)
    return (
        F.col("bucket").isin([row.bucket for row in hot_buckets])
        if hot_buckets
        else F.lit(False)
    )


def _select_candidate_lines(
    bucket_hits: DataFrame, shared_halves: DataFrame
) -> DataFrame:
    """Return the lines whose text is needed, with the `sizes` of their buckets above two entries and shared `sides`."""
    bucket_lines = bucket_hits.withColumn(
        "digest_1", F.expr("explode(array_append(coalesce(met, array()), digest_1))")
    )
    bucket_sizes = F.expr(
        "map_from_entries(collect_set(struct(bucket, entries)) FILTER (WHERE entries > 2)) AS sizes"
    )
    candidates = bucket_lines.unionByName(shared_halves, allowMissingColumns=True)
    return candidates.groupBy("digest_1").agg(
        bucket_sizes, F.collect_set("side").alias("sides")
    )


def _find_pairwise_duplicates(
    bucket_hits: DataFrame, candidates: DataFrame, config: LineDedupConfig
) -> DataFrame:
    raw_pairs = bucket_hits.select("digest_1", F.explode("met").alias("met")).filter(
        "digest_1 != met"
    )
    pairs = raw_pairs.selectExpr(
        "least(digest_1, met) AS one_digest", "greatest(digest_1, met) AS other_digest"
    ).distinct()
    for side in ("one", "other"):
        texts = candidates.select(
            F.col("digest_1").alias(f"{side}_digest"),
            F.struct(*_PLACE, "line").alias(side),
        )
        pairs = pairs.join(texts, f"{side}_digest")
    verified_pairs = pairs.filter(
        _is_near_duplicate(F.col("one.line"), F.col("other.line"), config)
    )
    return stage(
        verified_pairs.select(F.greatest("one", "other").alias("later"))
        .select("later.*")
        .drop("line"),
        "pairs",
    )


def _expand_large_buckets(candidates: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Expand candidate lines into membership rows for buckets with more than two entries.

    Either line of a pair may hold the unshifted segment, so each bucket is mirrored with index and probe roles swapped.
    """
    should_sketch = (F.array_max(F.map_values("sizes")) > _UNSKETCHED_ENTRIES) & (
        config.edits_for(F.col("length")) <= _SKETCHED_EDITS
    )
    sketch = F.when(should_sketch, bigram_sketch(F.col("line")))
    lines = _with_char_codes(candidates.filter("size(sizes) > 0")).withColumn(
        "sketch", sketch
    )
    members = (
        _explode_line_segments(lines, config)
        .withColumn("entries", F.try_element_at("sizes", "bucket"))
        .filter("entries IS NOT NULL")
        .withColumn("mirrored", F.expr("explode(array(false, true))"))
        .withColumn("bucket", F.xxhash64("bucket", "mirrored"))
        .withColumns(
            {
                "indexed": F.expr("in_place != mirrored"),
                "probing": F.expr("in_place OR NOT mirrored"),
            }
        )
    )
    return _with_remainder(members, "line", F.col("entries"), config)


def _match_first_entry(
    members: DataFrame, config: LineDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the lines that duplicate a `large` bucket's first entry, and the members of buckets with unresolved probes.

    Near duplicates of one line share most segments, so splitting alone would multiply rows without separating them.
    """
    position = F.struct(*_PLACE)

    def get_probes_after_first(rows: DataFrame, *extra_cols: str) -> DataFrame:
        first_entries = (
            rows.filter("indexed")
            .groupBy("bucket")
            .agg(F.min(F.struct(position.alias("at"), *extra_cols)).alias("first"))
        )
        return join_group_summary(
            rows.filter("probing"), first_entries, ["bucket"]
        ).filter(position > F.col("first.at"))

    probes = get_probes_after_first(members.filter("large"), "line")
    comparisons = probes.groupBy(*_PLACE, "line").agg(
        F.collect_set("first.line").alias("others")
    )
    matched = comparisons.filter(
        F.exists(
            "others", lambda other: _is_near_duplicate(F.col("line"), other, config)
        )
    )
    matched = stage(matched.select(*_PLACE, F.lit(True).alias("settled")), "settled")

    unresolved_buckets = (
        get_probes_after_first(members)
        .join(matched, _PLACE, "anti")
        .select("bucket")
        .distinct()
    )
    unresolved = join_group_summary(
        join_group_summary(members, unresolved_buckets, ["bucket"]),
        matched,
        _PLACE,
        "left",
    )
    unresolved = unresolved.withColumn(
        "probing", F.expr("probing AND settled IS NULL")
    ).filter("probing OR indexed")
    return matched, stage(unresolved.drop("settled"), "unsettled")


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, leaving only the variable part of templated lines."""
    reversed_rest = F.reverse("rest")
    bucket_bounds = members.groupBy("bucket").agg(
        F.array(
            F.min("rest"), F.max("rest"), F.min(reversed_rest), F.max(reversed_rest)
        ).alias("texts"),
        F.min(F.length("rest")).alias("shortest"),
    )
    texts = F.col("texts")
    prefix_len = common_prefix_length(texts[0], texts[1])
    suffix_len = F.least(
        common_prefix_length(texts[2], texts[3]), F.col("shortest") - prefix_len
    )
    with_affixes = join_group_summary(
        members,
        bucket_bounds.select(
            "bucket", prefix_len.alias("prefix"), suffix_len.alias("suffix")
        ),
        ["bucket"],
    )
    return with_affixes.withColumn(
        "rest", F.expr("substring(rest, prefix + 1, length(rest) - prefix - suffix)")
    )


def _split_large_buckets(
    parent_members: DataFrame, config: LineDedupConfig
) -> DataFrame:
    members = _explode_segments(
        parent_members.withColumnRenamed("indexed", "before"), "rest", F.col("bucket")
    )
    members = members.withColumn("indexed", F.col("indexed") & F.col("before")).filter(
        "probing OR indexed"
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.count_if("probing").alias("probes"),
        F.count_if("indexed").alias("entries"),
    )
    candidates = join_group_summary(
        members,
        bucket_sizes.filter("members > 1 AND probes > 0 AND entries > 0"),
        ["bucket"],
    )
    return _with_remainder(
        candidates, "rest", F.least("probes", "entries"), config
    ).distinct()


def _with_remainder(
    members: DataFrame, text: str, bucket_size: Column, config: LineDedupConfig
) -> DataFrame:
    """Add `rest`, the text with the segment removed if the bucket needs splitting again, and null otherwise."""
    should_split = (bucket_size > config.bucket_limit) & (F.col("width") > 0)
    remainder = F.when(
        should_split, F.overlay(text, F.lit(""), F.col("start") + 1, F.col("width"))
    )
    is_large = (bucket_size > min(_UNTRIED_ENTRIES, config.bucket_limit)).alias("large")
    return members.select(
        *_PLACE,
        "line",
        "sketch",
        "bucket",
        "edits",
        "indexed",
        "probing",
        is_large,
        remainder.alias("rest"),
    )


def _filter_with_earlier_match(
    members: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return the probes that are near duplicates of an earlier entry in the same bucket.

    The semi join stops at each probe's first match and never materializes pairs. Variants of a line share many
    buckets, so each pair is compared only in the one with the lowest id.
    """
    lines = members.groupBy(*_PLACE, "line", "sketch").agg(
        F.collect_set(F.struct("bucket", "indexed", "probing")).alias("roles")
    )
    lines = stage(
        lines.withColumns(
            {"length": F.length("line"), "counts": character_histogram(F.col("line"))}
        ),
        "counted",
    )

    def explode_by_role(role: str) -> DataFrame:
        filtered = lines.withColumn(
            "roles", F.filter("roles", lambda membership: membership[role])
        )
        lower_buckets = F.filter(
            "roles.bucket", lambda bucket: bucket < F.col("bucket")
        )
        return filtered.select("*", F.inline("roles")).withColumns(
            {"place": F.struct(*_PLACE), "lower": lower_buckets}
        )

    comparison_cols = ("bucket", "place", "length", "sketch", "counts", "lower", "line")
    entries = explode_by_role("indexed").select(
        *(F.col(name).alias(f"other_{name}") for name in comparison_cols)
    )
    allowed_edits = config.edits_for(F.least("length", "other_length"))
    length_diff = F.expr("abs(length - other_length)")
    is_candidate = (
        (length_diff <= allowed_edits)
        & (
            F.expr("coalesce(bit_count(sketch ^ other_sketch), 0)")
            <= SKETCH_BITS_PER_EDIT * allowed_edits
        )
        & F.expr("other_place < place")
        & (
            histogram_distance(F.col("counts"), F.col("other_counts")) + length_diff
            <= 2 * allowed_edits
        )
        & ~F.arrays_overlap("lower", "other_lower")
    )
    is_match = is_within_edit_distance(
        F.col("line"), F.col("other_line"), config.max_edits, allowed_edits
    )
    # Without the conditional, Spark would compute both text lengths for every pair before applying the cheap filters.
    return explode_by_role("probing").join(
        entries,
        F.expr("bucket = other_bucket") & F.when(is_candidate, is_match),
        "semi",
    )


def _is_near_duplicate(line: Column, other: Column, config: LineDedupConfig) -> Column:
    return is_within_edit_distance(
        line,
        other,
        config.max_edits,
        config.edits_for(F.least(F.length(line), F.length(other))),
    )
