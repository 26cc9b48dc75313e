"""DuckDB SQL that computes the expected results of :mod:`reelmark.queries.upkeep`."""

from reelmark.queries.ingestion_sql import (
    FILES,
    RECORDS,
    SOURCE_TO_BRONZE,
    NORMALIZED_HEADER,
)
from reelmark.queries.layers_sql import GOLD_BATCHES, GOLD_TABLES, WATERMARK_EXPRESSIONS
from reelmark.queries.shared_sql import (
    WATERMARK_TIME,
    MONTH_KEY,
    RATING_KEY,
    VALID_RATINGS,
    as_date,
    as_integer,
    distinct_users,
    present,
    released_movies,
    unique_key_rows,
    clean_text,
    title_case,
    upsert_batch,
)

_GOLD_KEYS = {
    "movies": "item_id",
    "users": "user_id, valid_from",
    "ratings": RATING_KEY,
}


def _gold_metrics(stage: str, dataset: str) -> str:
    stored_table = f"stored_{dataset}"
    key = _GOLD_KEYS[dataset]
    is_rolled_back = stage == "rolled_back"
    watermark_expr = as_integer("max_value") if dataset == "users" else WATERMARK_TIME
    return f"""(
        WITH now AS MATERIALIZED (FROM {stored_table if is_rolled_back else GOLD_TABLES[dataset]}),
        logged AS (
            SELECT max_value FROM load_ledger WHERE layer = 'gold' AND dataset_name = '{dataset}'
            UNION ALL SELECT {WATERMARK_EXPRESSIONS[dataset]} FROM {GOLD_BATCHES[dataset]} WHERE NOT {is_rolled_back})
        SELECT '{stage}' AS stage, '{dataset}' AS dataset_name,
            (SELECT count(*) FROM now) AS table_rows,
            (SELECT count(*) FROM now ANTI JOIN {stored_table} USING ({key})) AS rows_added,
            (SELECT count(*) FROM {stored_table} ANTI JOIN now USING ({key})) AS rows_missing,
            (SELECT count(*) FROM (FROM {stored_table} EXCEPT FROM now)) AS rows_changed,
            (SELECT max({watermark_expr})::VARCHAR FROM logged) AS mark)"""


GOLD_LOAD_ROLLBACK = " UNION ALL ".join(
    _gold_metrics(stage, dataset)
    for stage in ("loaded", "rolled_back", "reloaded")
    for dataset in _GOLD_KEYS
)


def _try_parse_date(regex: str, date_format: str) -> str:
    return f"""CASE WHEN regexp_full_match(date_text, '{regex}') AND NOT suffix(date_text, '0000')
        THEN try_strptime(date_text, '{date_format}') END"""


_SLASHES, _YEAR = r"\d\d?/\d\d?/\d{4}", r"\d{4}"
_MOVIE_COLUMNS = "item_id, movie_title, release_date, imdb_url, primary_genre"

MOVIE_DATE_RECOVERY = f"""
    WITH dated AS (
        SELECT *, {as_date("date_text")} AS usual,
            {_try_parse_date(_SLASHES, "%m/%d/%Y")} AS month_first,
            {_try_parse_date(_SLASHES, "%d/%m/%Y")} AS day_first,
            {_try_parse_date(_YEAR, "%Y")} AS bare_year,
            coalesce(usual, month_first, day_first, bare_year) AS release_date
        FROM (SELECT item_id, {clean_text("movie_title")} AS movie_title,
                     {clean_text("release_date")} AS date_text, {clean_text("imdb_url")} AS imdb_url,
                     {title_case(clean_text("primary_genre"))} AS primary_genre FROM raw_movies)
        WHERE item_id IS NOT NULL AND movie_title IS NOT NULL
    ), silver AS (
        SELECT DISTINCT {_MOVIE_COLUMNS} FROM dated WHERE release_date <= TIMESTAMP '1997-09-28'
    ), batch AS {unique_key_rows("silver", "item_id")}
    SELECT DISTINCT item_id, date_text,
        CASE WHEN month_first IS NOT NULL THEN 'M/d/yyyy' WHEN day_first IS NOT NULL THEN 'd/M/yyyy'
             WHEN bare_year IS NOT NULL THEN 'yyyy' END AS date_format,
        dated.release_date,
        CASE WHEN dated.release_date IS NULL THEN 'unreadable'
             WHEN dated.release_date > TIMESTAMP '1997-09-28' THEN 'after_cutoff'
             WHEN item_id NOT IN (SELECT item_id FROM batch) THEN 'quarantined'
             WHEN item_id NOT IN (SELECT item_id FROM stored_movies) THEN 'inserted'
             WHEN item_id IN (SELECT item_id FROM (FROM batch EXCEPT FROM stored_movies))
                 THEN 'updated'
             ELSE 'unchanged' END AS outcome,
        gold.release_date AS gold_release_date
    FROM dated LEFT JOIN {upsert_batch("stored_movies", "(FROM batch)", "item_id")} gold USING (item_id)
    WHERE date_text IS NOT NULL AND usual IS NULL"""


def _field_by_name(name_expr: str) -> str:
    return present(f"fields[list_position(names, {name_expr})]")


def _as_long(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^(-?\d+)(\.0)?$', 1) AS BIGINT)"


def _ingested_rows(dataset: str, **column_exprs: str) -> str:
    """Build SQL for a dataset's landed records; ``$$`` in each expression is the source field."""
    projections = (
        f"""{sql.replace("$$", _field_by_name(f"'{name}'"))} AS "{name}" """
        for name, sql in column_exprs.items()
    )
    return f"""(
        SELECT file_id, load_no, {", ".join(projections)}, map_from_entries(list_sort(
            [(e, {_field_by_name("e")}) FOR e IN extras IF {_field_by_name("e")} IS NOT NULL])) AS filled
        FROM {RECORDS} JOIN landed USING (file_id) WHERE dataset_name = '{dataset}')"""


_INGESTED_MOVIES = _ingested_rows(
    "movies",
    item_id=_as_long("$$"),
    **dict.fromkeys(["movie_title", "release_date", "imdb_url", "primary_genre"], "$$"),
)
_INGESTED_USERS = _ingested_rows(
    "users",
    user_id=_as_long("$$"),
    **dict.fromkeys(["age", "gender", "occupation", "zip_code"], "$$"),
)
_INGESTED_RATINGS = _ingested_rows(
    "ratings",
    rating=r"TRY_CAST(regexp_extract($$, '^-?\d+(\.\d+)?$') AS DOUBLE)",
    **dict.fromkeys(["user_id", "item_id", "timestamp"], _as_long("$$")),
)

SILVER_SCHEMA_DRIFT = f"""
    WITH landed AS (
        SELECT file_id, dataset_name, row_number() OVER (ORDER BY delivered_at, file_id) AS load_no,
            {NORMALIZED_HEADER} AS names,
            list_distinct([n FOR n IN names IF n <> '' AND n NOT IN [lower(e) FOR e IN expected]])
                AS extras
        FROM {FILES} SEMI JOIN (FROM ({SOURCE_TO_BRONZE}) WHERE status = 'landed') USING (file_id)
    ), ratings AS (
        FROM {_INGESTED_RATINGS}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
          AND "timestamp" BETWEEN 0 AND 2147483647
    ), stored AS (
        SELECT file_id, NULL::BIGINT AS user_id, item_id, NULL::TIMESTAMP AS rated_at, filled
        FROM {released_movies(_INGESTED_MOVIES)}
        UNION ALL SELECT file_id, user_id, NULL, NULL, filled FROM {distinct_users(_INGESTED_USERS)}
        UNION ALL SELECT file_id, user_id, item_id, make_timestamp("timestamp" * 1000000), filled
        FROM (SELECT DISTINCT landed.file_id, user_id, item_id, rating, "timestamp", filled
              FROM landed JOIN ratings ON ratings.load_no <= landed.load_no
              WHERE dataset_name = 'ratings')
    ), kept_columns AS (
        SELECT DISTINCT last.file_id, last.dataset_name, unnest(earlier.extras) AS column_name
        FROM landed last JOIN landed earlier USING (dataset_name)
        WHERE if(dataset_name = 'ratings',
                 earlier.load_no <= last.load_no
                     AND earlier.file_id IN (SELECT file_id FROM ratings),
                 earlier.file_id = last.file_id))
    SELECT file_id, dataset_name, user_id, item_id, rated_at, column_name,
           filled[column_name] AS column_value
    FROM stored JOIN kept_columns USING (file_id)"""

USER_HISTORY_REPAIR = """
    SELECT * EXCLUDE (next_start)
        REPLACE (next_start AS valid_to, next_start IS NULL AS is_current),
        valid_to IS DISTINCT FROM next_start OR is_current <> (next_start IS NULL) AS was_repaired
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS next_start
          FROM stored_users)"""

WITHDRAWN_RATINGS_PURGE = f"""
    WITH listed AS (SELECT *, {MONTH_KEY} FROM {VALID_RATINGS}),
         facts AS (SELECT *, {MONTH_KEY} FROM stored_ratings)
    FROM facts SEMI JOIN listed USING ({RATING_KEY})
    UNION ALL FROM facts ANTI JOIN listed USING (month_key)"""
