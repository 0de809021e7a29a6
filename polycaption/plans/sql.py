"""SQL fragments shared by the DuckDB reference queries."""

IS_SUPPORTED_LANGUAGE = "coalesce(language IN (SELECT source_lang FROM lexicon), false)"

SUPPORTED_CAPTIONS = f"(SELECT * FROM captions WHERE {IS_SUPPORTED_LANGUAGE})"

COMBINED_CORPORA = (
    "(SELECT * FROM corpus_main UNION ALL SELECT * FROM corpus_additional)"
)

DEDUPLICATED_CORPORA = f"""(
    SELECT * FROM {COMBINED_CORPORA}
    QUALIFY row_number() OVER (
        PARTITION BY url, text
        ORDER BY eng_text NULLS LAST, language NULLS LAST, width NULLS LAST, height NULLS LAST,
            hash NULLS LAST) = 1)"""

LABELLED_SHARDS = """(
    SELECT *, row_number() OVER file - 1 AS position, (ntile(360) OVER file - 1)::INT AS shard_id
    FROM captions WINDOW file AS (PARTITION BY source_file ORDER BY row_id))"""

PARSED_REQUESTS = r"""(
    SELECT request,
        CASE WHEN valid THEN regexp_replace(tail, ':[0-9]+$', '') END AS source_file,
        CASE WHEN valid THEN string_split(tail, ':')[-1]::INT END AS shard_id,
        valid
    FROM (
        SELECT request, string_split(request, '/')[-1] AS tail,
            coalesce(regexp_full_match(tail, '(?s).*\.parquet:[0-9]{1,9}'), false) AS valid
        FROM shard_requests))"""

LISTED_SHARDS = r"""(
    SELECT regexp_replace(name, '_[0-9]+\.parquet$', '') AS source_file,
        regexp_extract(name, '([0-9]+)\.parquet$', 1)::INT AS shard_id,
        count(*) AS n_lines
    FROM (
        SELECT list_filter(string_split_regex(line, '[[:space:]]'), lambda f: f <> '')[-1] AS name
        FROM output_listing)
    WHERE regexp_full_match(name, '.+_[0-9]{1,9}\.parquet')
    GROUP BY ALL)"""

REQUESTED_CAPTIONS = f"""(
    SELECT * EXCLUDE (position)
    FROM {LABELLED_SHARDS} SEMI JOIN {PARSED_REQUESTS} USING (source_file, shard_id))"""

SIZE_RANGES = (
    "(VALUES (0, 128), (128, 256), (256, 512), (512, 1024), (1024, NULL)) AS r (lo, hi)"
)

LENGTH_RANGES = (
    "(VALUES (0, 25), (25, 50), (50, 100), (100, 150), (150, NULL)) AS r (lo, hi)"
)


def unlabelled_shards_sql(shard_size: int = 50_000) -> str:
    """Build SQL that assigns a ``shard_id`` to each unlabelled caption."""
    return f"""(
    SELECT * EXCLUDE (k),
        (ntile(k) OVER (PARTITION BY source_file ORDER BY row_id) - 1)::INT AS shard_id
    FROM (
        SELECT *, greatest(1, count(*) OVER (PARTITION BY source_file) // {shard_size}) AS k
        FROM captions_unlabelled))"""


PENDING_CAPTIONS = f"""(
    SELECT * FROM {unlabelled_shards_sql()} ANTI JOIN {LISTED_SHARDS} USING (source_file, shard_id))"""


def translation_sql(
    relation: str,
    source: str = "language",
    target: str = "en",
    output: str = "eng_text",
) -> str:
    """Build SQL that adds a lexicon translation; a null ``source`` uses the unlabelled route."""
    return f"""(
    WITH numbered AS MATERIALIZED (
        SELECT *, ({source})::VARCHAR AS src, row_number() OVER () AS line_no FROM {relation}),
    entries AS (
        SELECT source_lang AS src, source_word, target_word
        FROM lexicon WHERE target_lang = '{target}'
        UNION ALL
        SELECT NULL, source_word, arg_min(target_word, source_lang)
        FROM lexicon WHERE target_lang = '{target}' GROUP BY source_word),
    pieces AS (
        SELECT line_no, src, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT line_no, src, string_split(text, ' ') AS words FROM numbered)),
    joined AS (
        SELECT line_no, string_agg(coalesce(target_word, word), ' ' ORDER BY place) AS {output}
        FROM pieces LEFT JOIN entries
            ON word = source_word AND pieces.src IS NOT DISTINCT FROM entries.src
        WHERE pieces.src IS NOT NULL OR place <= 30
        GROUP BY line_no)
    SELECT * EXCLUDE (src, line_no) FROM numbered LEFT JOIN joined USING (line_no))"""


def enriched(corpus: str) -> str:
    """Build SQL that left-joins the corpus to the aesthetic scores to add ``prediction``."""
    return f"""(
    SELECT c.hash, url, text, eng_text, language, width, height, prediction
    FROM {corpus} AS c LEFT JOIN aesthetic_scores AS s ON c.hash = s.hash)"""


def range_counts_sql(relation: str, field: str, value_col: str, ranges: str) -> str:
    """Build SQL that counts rows per range: ``field``, ``lo``, ``hi``, ``label``, ``n_rows``."""
    return f"""
    SELECT '{field}' AS field, lo, hi,
        concat('Number with {field} >= ', lo, ' and {field} <= ' || hi) AS label,
        (SELECT count(*) FROM {relation} WHERE {value_col} BETWEEN lo AND coalesce(hi, {value_col})) AS n_rows
    FROM {ranges}"""


def report(relation: str) -> str:
    """Build SQL for the sixteen-row corpus report."""
    return f"""(
    WITH corpus AS (SELECT width, height, length(eng_text) AS lenengtext FROM {relation})
    SELECT 'Number of uniques' AS label, count(*) AS n_rows FROM corpus
    UNION ALL
    SELECT label, n_rows FROM (
        {range_counts_sql("corpus", "WIDTH", "height", SIZE_RANGES)}
        UNION ALL {range_counts_sql("corpus", "HEIGHT", "width", SIZE_RANGES)}
        UNION ALL {range_counts_sql("corpus", "lenengtext", "lenengtext", LENGTH_RANGES)}))"""


def deciles_sql(relation: str, value_col: str, *group_by: str) -> str:
    """Build SQL for per-group deciles, at index ``decile * (n // 10)`` of the sorted non-nulls."""
    group_cols = "".join(f"{name}, " for name in group_by)
    return f"""(
    SELECT {group_cols}decile::INT AS decile, len(sorted) AS n,
        sorted[decile * (len(sorted) // 10) + 1] AS {value_col}
    FROM (
        SELECT *, unnest(range(1, 10)) AS decile
        FROM (
            SELECT {group_cols}list({value_col} ORDER BY {value_col}) AS sorted
            FROM {relation} WHERE {value_col} IS NOT NULL GROUP BY ALL HAVING count(*) > 0)))"""
