"""Near-duplicate line removal using an exact set-similarity join written with built-in Spark functions.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). When each line's
tokens are sorted rarest first, two similar lines must share a token in their prefixes. Lines are joined on prefix
tokens under the length, positional and bitmap filters, and the candidate pairs are verified on the actual words.
The number of lines per token grows linearly with the corpus and the number of pairs quadratically, so the join key
also includes a size band, which is narrower for more frequent tokens. The bitmap filter is ineffective for long
lines, so these get an extended prefix and must share correspondingly more prefix tokens.

Duplicate clusters are never expanded into all their pairs. Exact duplicates are reduced to their first occurrence
by an aggregation. Each line is then compared with a few cluster leaders, also under the length and bitmap filters,
which resolves nearly all lines in a near-duplicate cluster. Resolved lines are still indexed but do not probe.

A token is the 32-bit hash of a word. Hash collisions only let more candidate pairs through the filters.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linentrace.functions.evaluation import optimizer_barrier, bind_once
from linentrace.llm.documents import (
    DOCUMENT,
    hint_shuffle_hash,
    select_comparable_docs,
    temporary_conf,
    stash,
    temporary_stash,
    temp_column_name,
    with_struct_fields,
    join_doc_results,
)
from linentrace.operators.keyed import prefilter_by_batch_keys, aggregate_by_key

_PLACE = ["doc_id", "line_no"]
_LINE = [*DOCUMENT, "line_no"]
_DIGEST = ["digest_high", "digest_low"]
_BITMAPS = ["low_bits", "high_bits"]
_OTHER_BLANKS = "\t\v\f\r"
# Spark interprets the lambdas of higher-order functions, so the bitmap is unrolled into plain expressions for this
# many tokens, in blocks that shorter lines skip.
_SPELLED_OUT = 128
_BLOCK = 16
# The legacy Parquet format does not wrap each list element in a group, so numeric arrays are written faster.
_BARE_LISTS = {"spark.sql.parquet.writeLegacyFormat": "true"}
# Size the hash aggregate's fast first-level map to fit the default number of buckets, and use its vectorized form.
_ROOMY_COUNT = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# Input splits per token-counting task. Each task shuffles nearly every bucket regardless of its input size.
_SPLITS_PER_COUNT = 4
# A leader is the first line with the same run of this many words at its start, at its end, or on either side of its
# prefix boundary.
_LEAD_WORDS = 4
# Groups up to this size get no leader, because the join finds their few pairs more cheaply.
_SMALL_GROUP = 4
# Maximum number of resolved line positions to broadcast.
_MAX_BROADCAST_PLACES = 500_000
# The join runs in this many sequential passes, each on a subset of the tokens, to reduce peak shuffle disk usage.
_WAVES = 2
# Token frequency at which a size band has width 1 on the natural log scale. Narrower bands need more probes but
# produce fewer pairs; the costs balance when the width shrinks with the square root of the frequency.
_UNIT_BAND_COUNT = 128
# At this prefix length, the bitmaps of similar lines can differ in nearly as many bits as those of unrelated lines.
# A prefix is extended by _EXTRA_TOKENS for every multiple of this length.
_LONG_PREFIX = 32
_EXTRA_TOKENS = 3


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, rarity_bits: int = 18
) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and add ``n_lines`` (the original count) and ``n_removed``.

    Texts are split on line feeds, and each line is treated as a set of lowercase words split on ASCII whitespace.
    A line is removed if its Jaccard similarity with an earlier line, ordered by ``doc_id`` and then line number, is
    at least ``threshold``. Comparisons use the input, so the earlier line may itself be removed. Token frequencies
    are counted over all lines in ``2 ** rarity_bits`` buckets, which bounds the size of the table sent to tasks and
    does not affect the result.

    Lines without words are kept. Null texts stay null and, like empty texts, have zero lines. Duplicate rows do not
    count as earlier than each other. Rows with a null id keep all their lines and cause no removals in other rows.
    Existing columns with the output names are overwritten.
    """
    share = Fraction(threshold).limit_denominator(1000)
    if not 0 < share <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = select_comparable_docs(docs)
    with temporary_conf(docs.sparkSession, _BARE_LISTS):
        with temporary_stash(_tokenize_lines(texts)) as tokenized:
            lines = tokenized.filter(F.col("size") > 0)
            sketches = stash(
                _flag_exact_duplicates(
                    _build_line_sketches(lines, share, rarity_bits), lines
                ),
                "line-sketches",
            )
        distinct_lines = sketches.filter(~F.col("is_copy"))
        leader_pairs = _leader_pairs(
            distinct_lines.select(
                F.struct(*_PLACE, "size", *_BITMAPS).alias("first"), "leads"
            )
        )
        resolved = _verify(
            stash(_filter_candidate_pairs(leader_pairs, share), "line-pairs"),
            texts,
            share,
        )
        flagged = _flag_resolved_lines(
            distinct_lines.drop("leads", "is_copy"), resolved
        )
    candidate_dfs = [
        stash(_prefix_candidate_pairs(flagged, share, wave), "line-pairs")
        for wave in range(_WAVES)
    ]
    matched = _verify(
        stash(
            _filter_by_match_count(reduce(DataFrame.union, candidate_dfs)), "line-pairs"
        ),
        texts,
        share,
    )
    return _remove_lines(
        docs, sketches.filter("is_copy").select(_LINE).union(resolved).union(matched)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _word_separator(line: Column) -> Column:
    """Choose the word separator for a line. Regex splitting is slow, so use a plain space where possible."""
    line_bytes = line.cast("binary")
    has_other_whitespace = reduce(
        or_, [F.contains(line_bytes, F.lit(char.encode())) for char in _OTHER_BLANKS]
    )
    return F.when(has_other_whitespace, f"[ {_OTHER_BLANKS}]").otherwise(" ")


def _distinct_words(line: Column, separator: Column) -> Column:
    """Return the distinct lowercase words of a line."""
    return F.array_except(F.split(F.lower(line), separator), F.array(F.lit("")))


def _line_digest(line_col: str) -> list[Column]:
    return [
        F.xxhash64(F.lit(seed), line_col).alias(name)
        for seed, name in enumerate(_DIGEST)
    ]


def _line_position(struct_col: str) -> Column:
    return F.struct(*[F.col(struct_col)[name].alias(name) for name in _PLACE])


def _parity_bitmap(bit_sql: str) -> Column:
    """Build a 64-bit XOR bitmap of the ``tokens`` for which ``bit_sql`` is 1, indexed by their low six bits."""

    def token_mask(token: str) -> str:
        return f"shiftleft({bit_sql.format(token=token)}, {token})"

    def unroll_block(start: int) -> str:
        return " ^ ".join(
            f"coalesce({token_mask(f'get({head}, {i})')}, 0L)"
            for i in range(start, start + _BLOCK)
        )

    # Each column reference is unpacked from the row again, whereas a common subexpression is evaluated only once.
    head = f"slice(tokens, 1, {_SPELLED_OUT})"
    tail = f"slice(tokens, {_SPELLED_OUT + 1}, size(tokens))"
    blocks = {
        start: unroll_block(start) for start in range(_BLOCK, _SPELLED_OUT, _BLOCK)
    }
    blocks[_SPELLED_OUT] = (
        f"aggregate({tail}, 0L, (bitmap, token) -> bitmap ^ {token_mask('token')})"
    )
    return F.expr(
        " ^ ".join(
            [
                unroll_block(0),
                *(
                    f"if(size(tokens) > {start}, {block}, 0L)"
                    for start, block in blocks.items()
                ),
            ]
        )
    )


def _tokenize_lines(texts: DataFrame) -> DataFrame:
    """Explode texts into lines with a digest, ``tokens`` (one per distinct word, in line order) and ``size``.

    ``low_bits`` and ``high_bits`` are the parity bitmaps of the negative and non-negative tokens, respectively.
    """
    lines = texts.select(
        *DOCUMENT, F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line")
    )
    # A separate column lets the separator use codegen instead of being interpreted with the higher-order function.
    lines = lines.select(
        "*", optimizer_barrier(_word_separator(F.col("line"))).alias("separator")
    )
    tokens = F.transform(
        _distinct_words(F.col("line"), F.col("separator")), lambda word: F.hash(word)
    )
    hashed = lines.select(*_LINE, *_line_digest("line"), tokens.alias("tokens"))
    with_low_bits = hashed.withColumns(
        {
            "size": F.size("tokens"),
            "low_bits": _parity_bitmap("bigint(shiftrightunsigned({token}, 31))"),
        }
    )
    return with_low_bits.withColumn(
        "high_bits", _parity_bitmap("1L").bitwiseXOR(F.col("low_bits"))
    )


def _flag_exact_duplicates(sketches: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the digest in ``sketches`` with ``is_copy``, which flags exact duplicates of an earlier line."""
    # Pack the position into one number: min() can use a hash aggregate on numbers but needs a sort on structs.
    packed_position = F.col("doc_id").cast("decimal(19, 0)") * (1 << 31) + F.col(
        "line_no"
    )
    groups = lines.groupBy(_DIGEST).agg(
        F.min(packed_position).alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = stash(groups.filter("copies > 1").drop("copies"), "line-copies")
    joined = sketches.join(duplicate_groups.hint("shuffle_hash"), _DIGEST, "left")
    return joined.withColumn(
        "is_copy", F.coalesce(F.col("first") < packed_position, F.lit(False))
    ).drop(*duplicate_groups.columns)


def _leader_pairs(distinct_lines: DataFrame) -> DataFrame:
    """Pair each line (``later``) with each of its cluster leaders (``earlier``)."""
    keyed_lines = distinct_lines.select(
        F.col("first").alias("later"), F.explode("leads").alias("lead")
    )
    large_groups = stash(
        keyed_lines.groupBy("lead").count().filter(F.col("count") > _SMALL_GROUP),
        "crowded-leads",
    )
    members = prefilter_by_batch_keys(keyed_lines, large_groups, ["lead"]).join(
        large_groups.hint("shuffle_hash"), "lead"
    )
    members = stash(members.select("lead", "later"), "leads")
    pairs = members.join(
        aggregate_by_key(members, ["lead"], F.min("later").alias("earlier")), "lead"
    )
    return (
        pairs.filter(_line_position("earlier") < _line_position("later"))
        .select("later", "earlier")
        .distinct()
    )


def _meets_threshold(overlap: Column, total_size: Column, share: Fraction) -> Column:
    """Check that two sets with this ``overlap`` and combined size have a Jaccard similarity of at least ``share``."""
    return (
        overlap.cast("double") * (share.numerator + share.denominator)
        >= total_size * share.numerator
    )


def _passes_similarity_filters(left: str, right: str, share: Fraction) -> Column:
    """Check whether the lines ``left`` and ``right`` pass the bitmap and length filters."""
    (x_size, y_size), *bitmaps = (
        (F.col(f"{left}.{name}"), F.col(f"{right}.{name}"))
        for name in ("size", *_BITMAPS)
    )
    # Doubles represent these values exactly and avoid the per-pair overflow checks of integer arithmetic.
    total_size = x_size.cast("double") + y_size
    low_distance, high_distance = (F.bit_count(x.bitwiseXOR(y)) for x, y in bitmaps)
    bitmap_filter = _meets_threshold(
        (total_size - low_distance - high_distance) * 0.5, total_size, share
    )
    # Evaluate the bitmap filter first because it rejects nearly every pair.
    return bitmap_filter & _meets_threshold(F.least(x_size, y_size), total_size, share)


def _filter_candidate_pairs(pairs: DataFrame, share: Fraction) -> DataFrame:
    """Return the line positions of the ``pairs`` that pass the length and bitmap filters and need verification."""
    candidates = pairs.filter(_passes_similarity_filters("later", "earlier", share))
    return candidates.select(
        *[_line_position(side).alias(side) for side in ("later", "earlier")]
    )


def _frequency_table(lines: DataFrame, bucket_bits: int) -> Column:
    """Build an array of line counts per token bucket, each capped at ``2 ** 30`` and shifted left by 32 bits."""
    spark = lines.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        lines.rdd.getNumPartitions() // _SPLITS_PER_COUNT,
    )
    tokens = (
        lines.select("tokens")
        .coalesce(n_tasks)
        .select(F.explode("tokens").alias("token"))
    )
    # Aggregate before the union to keep the tokens within a single whole-stage codegen block.
    observed_counts = tokens.groupBy(
        F.shiftrightunsigned("token", 32 - bucket_bits).alias("id")
    ).count()
    all_buckets = spark.range(1 << bucket_bits).withColumn("count", F.lit(1))
    counts = (
        observed_counts.union(all_buckets)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )
    entry = F.shiftleft("id", 32) + F.least("count", F.lit(1 << 30))
    table = F.transform(
        F.sort_array(F.collect_list(entry)), lambda packed: F.shiftleft(packed, 32)
    )
    with temporary_conf(spark, _ROOMY_COUNT):
        return stash(counts.agg(table.alias("frequencies")), "token-counts").scalar()


def _prefix_length(size: Column, min_overlap_ratio: Fraction) -> Column:
    """Return a prefix length guaranteed to intersect any subset with at least ``min_overlap_ratio`` of the tokens."""
    max_mismatch_ratio = 1 - min_overlap_ratio
    return (
        size.cast("long")
        * max_mismatch_ratio.numerator
        / max_mismatch_ratio.denominator
    ).cast("int") + 1


def _prefix_extension_length(size: Column, share: Fraction) -> Column:
    """Return the number of extra prefix tokens for a long line, always less than its overlap with any similar line."""
    return (size * float(min(share, 1 - share)) / _LONG_PREFIX).cast(
        "int"
    ) * _EXTRA_TOKENS


def _build_line_sketches(
    lines: DataFrame, share: Fraction, rarity_bits: int
) -> DataFrame:
    """Compute each line's ``prefix`` and leader blocking keys (``leads``), keeping its digest, size and bitmaps."""

    def frequency_sort_key(token: Column) -> Column:
        return F.coalesce(
            F.col("frequencies")[F.shiftrightunsigned(token, 32 - rarity_bits)] + token,
            F.lit(0),
        )

    def blocking_key(array_col: str, start: Column) -> Column:
        clamped_start = F.greatest(F.least(start, size - _LEAD_WORDS), F.lit(0))
        return F.xxhash64(
            *[F.get(array_col, clamped_start + offset) for offset in range(_LEAD_WORDS)]
        )

    size = F.col("size")
    prefix_len = _prefix_length(size, share)
    # Higher-order functions cannot reference a subquery, but the optimizer inlines a column that is used only once.
    with_frequencies = lines.withColumn(
        "frequencies", _frequency_table(lines, rarity_bits)
    )
    with_sorted_tokens = with_frequencies.select(
        *lines.columns,
        F.sort_array(F.transform("tokens", frequency_sort_key)).alias("by_rarity"),
    )
    edge_keys = [blocking_key("tokens", F.lit(0)), blocking_key("tokens", size)]
    return with_sorted_tokens.select(
        *_LINE,
        *_DIGEST,
        size,
        F.slice(
            "by_rarity", 1, prefix_len + _prefix_extension_length(size, share)
        ).alias("prefix"),
        F.when(
            size > _LEAD_WORDS,
            F.array(
                *edge_keys,
                blocking_key("by_rarity", prefix_len - _LEAD_WORDS),
                blocking_key("by_rarity", prefix_len),
            ),
        )
        .otherwise(F.array(blocking_key("by_rarity", prefix_len)))
        .alias("leads"),
        *_BITMAPS,
    )


def _flag_resolved_lines(sketches: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add a ``settled`` flag to ``sketches`` for the lines already ``resolved`` as near duplicates of a leader."""
    flags = resolved.withColumn("settled", F.lit(True))
    if resolved.count() <= _MAX_BROADCAST_PLACES:
        return sketches.join(F.broadcast(flags), _LINE, "left").fillna(False)
    return stash(
        sketches.join(flags.hint("shuffle_hash"), _LINE, "left").fillna(False),
        "line-sketches",
    )


def _prefix_entries(
    sketches: DataFrame, share: Fraction, wave: int
) -> tuple[DataFrame, DataFrame]:
    """Build the probe side ``x`` and the index side ``y`` of the join for the prefix tokens in pass ``wave``.

    Of two unresolved lines, the longer one probes. The shorter one must share a larger fraction of its tokens, so
    a shorter prefix is indexed. The join ``key`` combines a shared token with the size band of the shorter line.
    Positions are reduced by the line's prefix extension so that as many additional shared tokens pass the filters.
    """
    size = F.col("size").cast("long")
    position = F.col("position")
    is_resolved = F.col("settled")
    entries = sketches.select("*", F.posexplode("prefix").alias("position", "ranked"))
    entries = entries.withColumn(
        "position",
        F.greatest(position - _prefix_extension_length(size, share), F.lit(0)),
    )
    token = F.col("ranked").bitwiseAND(0xFFFFFFFF)
    frequency = F.shiftright("ranked", 32)
    # Bands narrower than the size range of a line's possible matches would add probes for little benefit.
    band_width = F.greatest(
        F.sqrt(_UNIT_BAND_COUNT / frequency), F.lit(float(1 - share))
    )

    def with_join_key(condition: Column, *size_bounds: Column) -> DataFrame:
        bands = F.sequence(
            *[F.floor(F.log(bound) / band_width) for bound in size_bounds]
        )
        banded = entries.filter((token % _WAVES == wave) & condition).withColumn(
            "band", F.explode(bands)
        )
        return banded.withColumn("key", F.shiftleft("band", 32) + token)

    min_match_size = F.ceil(size * share.numerator / share.denominator)
    max_match_size = (
        F.floor(
            (size - position) * (share.numerator + share.denominator) / share.numerator
        )
        - size
    )
    in_index_prefix = position < _prefix_length(size, 2 * share / (1 + share))
    probe_df = with_join_key(
        ~is_resolved, min_match_size, F.least(size, max_match_size)
    )
    index_df = with_join_key(
        is_resolved | in_index_prefix,
        F.when(is_resolved, min_match_size).otherwise(size),
        size,
    )
    return probe_df.alias("x"), index_df.alias("y")


def _prefix_candidate_pairs(
    sketches: DataFrame, share: Fraction, wave: int
) -> DataFrame:
    """Emit a (``later``, ``earlier``) pair for each shared prefix token in pass ``wave`` that satisfies all filters.

    Across all passes, a pair of similar lines appears at least ``needed`` times.
    """
    probe_df, index_df = _prefix_entries(sketches, share, wave)

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"x.{name}"), F.col(f"y.{name}")

    (x_size, y_size), (x_doc, y_doc), (x_line, y_line) = map(
        column_pair, ("size", *_PLACE)
    )
    max_overlap = F.least(x_size - F.col("x.position"), y_size - F.col("y.position"))
    positional_filter = _meets_threshold(
        max_overlap, x_size.cast("long") + y_size, share
    )
    y_is_earlier = (y_doc < x_doc) | ((y_doc == x_doc) & (y_line < x_line))
    order_filter = F.when(
        F.col("y.settled") | (x_size == y_size), y_is_earlier
    ).otherwise(y_size < x_size)
    same_key = F.col("x.key") == F.col("y.key")
    pairs = probe_df.join(
        index_df,
        same_key
        & _passes_similarity_filters("x", "y", share)
        & positional_filter
        & order_filter,
    )
    positions = F.struct(x_doc, x_line), F.struct(y_doc, y_line)
    min_matches = _prefix_extension_length(F.least(x_size, y_size), share) + 1
    return pairs.select(
        F.greatest(*positions).alias("later"),
        F.least(*positions).alias("earlier"),
        min_matches.alias("needed"),
    )


def _filter_by_match_count(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``pairs`` that appear at least ``needed`` times."""
    aggregated = pairs.groupBy("later", "earlier").agg(
        (F.count("*") >= F.min("needed")).alias("enough")
    )
    return aggregated.filter("enough").drop("enough")


def _verify(pairs: DataFrame, texts: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct ``later`` lines of the pairs whose exact Jaccard similarity is at least ``share``."""

    def extract_line(line_no: Column) -> Column:
        return F.struct(line_no.alias("line_no"), F.get("lines", line_no).alias("line"))

    positions = pairs.select(F.inline(F.array("later", "earlier")))
    line_nos_by_doc = stash(
        positions.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")),
        "line-places",
    )
    split_docs = prefilter_by_batch_keys(texts, line_nos_by_doc, ["doc_id"]).select(
        *DOCUMENT, _split_lines(F.col("text")).alias("lines")
    )
    lines = split_docs.join(hint_shuffle_hash(line_nos_by_doc), "doc_id").select(
        *DOCUMENT, F.inline(F.transform("wanted", extract_line))
    )
    lines = stash(lines.distinct(), "line-texts").select(
        *_LINE, "line", F.struct(*_PLACE).alias("later")
    )

    earlier_lines = lines.select(
        F.col("later").alias("earlier"), F.col("line").alias("other")
    )
    paired = pairs.join(earlier_lines, "earlier").join(lines, "later")
    later_words, earlier_words = (
        optimizer_barrier(_distinct_words(F.col(name), _word_separator(F.col(name))))
        for name in ("line", "other")
    )
    word_sets = paired.select("*", later_words.alias("one"), earlier_words.alias("two"))
    overlap = F.size(F.array_intersect("one", "two")).cast("long")
    total_size = F.size("one").cast("long") + F.size("two")
    similar = word_sets.filter(_meets_threshold(overlap, total_size, share))
    return stash(similar.select(_LINE).distinct(), "similar-lines")


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    temp_col = temp_column_name(docs)
    joined = join_doc_results(
        docs, lines.groupBy(DOCUMENT).agg(F.collect_set("line_no").alias(temp_col))
    )
    text = F.col("text")
    removed_line_nos = F.col(temp_col)

    def build_result(all_lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed_line_nos
        )
        deduplicated_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )
        return F.struct(
            F.coalesce(deduplicated_text, text).alias("text"),
            F.when(text != "", F.size(all_lines))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            F.coalesce(F.array_size(removed_line_nos), F.lit(0))
            .cast("long")
            .alias("n_removed"),
        )

    return with_struct_fields(joined, bind_once(_split_lines(text), build_result)).drop(
        temp_col
    )
