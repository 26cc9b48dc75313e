"""DuckDB SQL that computes the expected results of :mod:`reelmark.queries.ingestion`."""

from reelmark.queries.shared_sql import (
    DISTINCT_RATINGS,
    IN_DUE_WEEK,
    MONTH_KEY,
    RATING_COLUMNS,
    RATING_KEY,
    MISSING_TOKEN_LITERALS,
    as_date,
    as_integer,
    present,
    rating_batch,
    strip_whitespace,
)

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'


def _parse_csv_fields(text: str) -> str:
    return f"""CASE WHEN {text} <> ''
        AND regexp_full_match({text}, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*')
        THEN [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
              FOR f IN regexp_extract_all({text} || ',', '({_CSV_FIELD_PATTERN}),', 1)] END"""


FILES = f"""(
    SELECT *, {_parse_csv_fields("header_text")} AS header,
        CASE dataset_name
            WHEN 'movies'
                THEN ['item_id', 'movie_title', 'release_date', 'IMDb_URL', 'primary_genre']
            WHEN 'ratings' THEN ['user_id', 'item_id', 'rating', 'timestamp']
            WHEN 'users' THEN ['user_id', 'age', 'gender', 'occupation', 'zip_code']
            ELSE [] END AS expected
    FROM source_files)"""

RECORDS = f"(SELECT *, {_parse_csv_fields('csv_text')} AS fields FROM source_lines WHERE csv_text <> '')"
NORMALIZED_HEADER = (
    f"[replace(lower({strip_whitespace('h')}), ' ', '_') FOR h IN header]"
)


def _values(dataset: str, columns: list[str], header: str = NORMALIZED_HEADER) -> str:
    select_exprs = (
        f"""{present(f"fields[list_position(names, '{column}')]")} AS "{column}" """
        for column in columns
    )
    return f"""(
        SELECT line_id, file_id, delivered_at, {", ".join(select_exprs)}
        FROM {RECORDS} JOIN (SELECT *, {header} AS names FROM {FILES}) USING (file_id)
        WHERE dataset_name = '{dataset}' AND len(fields) <= len(header))"""


def _typed_ratings(header: str) -> str:
    return rf"""(
        SELECT line_id, file_id, delivered_at,
            {as_integer("user_id")} AS user_id, {as_integer("item_id")} AS item_id,
            TRY_CAST(regexp_extract(rating, '^-?\d+(\.\d+)?$') AS DOUBLE) AS rating,
            CASE WHEN {as_integer('"timestamp"')} < 2147483648
                THEN make_timestamp({as_integer('"timestamp"')} * 1000000) END AS rated_at
        FROM {_values("ratings", ["user_id", "item_id", "rating", "timestamp"], header)})"""


SOURCE_TO_BRONZE = f"""
    WITH measured AS (
        SELECT file_id, count(*) AS records, bool_or(fields IS NULL) AS damaged,
               max(len(fields)) AS widest,
               sum(len([v FOR v IN fields IF v NOT IN ({MISSING_TOKEN_LITERALS})])) AS filled
        FROM {RECORDS} GROUP BY file_id
    ), judged AS (
        SELECT *, header IS NOT NULL AND NOT coalesce(damaged OR widest > len(header), false)
            AS readable
        FROM {FILES} LEFT JOIN measured USING (file_id))
    SELECT file_id, dataset_name,
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN bool_or(readable AND NOT list_has_all(header, expected))
                 OVER (PARTITION BY delivered_at) THEN 'rejected'
             ELSE 'landed' END AS status,
        CASE WHEN readable THEN coalesce(records, 0) END AS record_count,
        CASE WHEN readable THEN coalesce(records * len(header) - filled, 0)::BIGINT END
            AS null_count
    FROM judged"""

READ_RATINGS_CSV = (
    f"SELECT * EXCLUDE (delivered_at) FROM {_typed_ratings(NORMALIZED_HEADER)}"
)

_MOVIE_COLUMNS = ["item_id", "movie_title", "release_date", "imdb_url", "primary_genre"]

READ_MOVIES_CSV = f"""
    SELECT line_id, file_id, {as_integer("item_id")} AS item_id, movie_title,
           {as_date(strip_whitespace("release_date"))} AS release_date, imdb_url, primary_genre
    FROM {_values("movies", _MOVIE_COLUMNS)}"""

READ_USERS_CSV = f"""
    SELECT line_id, file_id, {as_integer("user_id")} AS user_id,
           {as_integer("age", 9)}::INTEGER AS age, gender, occupation, zip_code
    FROM {_values("users", ["user_id", "age", "gender", "occupation", "zip_code"])}"""

CSV_MALFORMED_RECORDS = f"""
    SELECT line_id, file_id,
        CASE WHEN header IS NULL THEN 'no_header'
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN len(fields) > len(header) THEN 'too_many_fields'
             WHEN len(fields) < len(header) THEN 'too_few_fields' END AS reason,
        CASE WHEN header IS NOT NULL THEN len(fields)::INTEGER END AS field_count, csv_text
    FROM {RECORDS} LEFT JOIN {FILES} USING (file_id)
    WHERE reason IS NOT NULL"""

CSV_RATINGS_TO_GOLD = f"""
    SELECT {RATING_COLUMNS}, {MONTH_KEY}, file_id FROM {_typed_ratings("header")}
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY {RATING_KEY} ORDER BY delivered_at DESC, line_id DESC) = 1"""

SNAPSHOT_REPLACE = f"""
    SELECT 'parquet' AS file_format, * FROM raw_movies
    UNION ALL
    SELECT 'csv', item_id, {", ".join(map(present, _MOVIE_COLUMNS[1:]))} FROM raw_movies"""

RATINGS_MONTH_PARTITIONS = f"""
    SELECT {MONTH_KEY}, strftime(rated_at, 'ratings_%Y_%m') AS partition_name,
           date_trunc('month', rated_at)::DATE AS start_date, last_day(rated_at) + 1 AS end_date,
           count(*) AS row_count, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM {DISTINCT_RATINGS} GROUP BY ALL"""

STAGE_RATINGS_TO_DATABASE = (
    f"SELECT * FROM {rating_batch(DISTINCT_RATINGS, IN_DUE_WEEK)}"
)
