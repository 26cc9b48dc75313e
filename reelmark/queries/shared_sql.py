"""DuckDB SQL fragments shared by the expected-result queries."""

from reelmark.functions.text import MISSING_TOKENS

MISSING_TOKEN_LITERALS = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

IN_DUE_WEEK = "rated_at >= TIMESTAMP '1998-03-29' AND rated_at < TIMESTAMP '1998-04-05'"
MONTH_KEY = "strftime(rated_at, '%Y-%m') AS month_key"
RATING_KEY = "user_id, item_id, rated_at"
RATING_COLUMNS = "user_id, item_id, rating, rated_at"


def present(text: str) -> str:
    """Replace missing-value tokens with null."""
    return f"CASE WHEN {text} NOT IN ({MISSING_TOKEN_LITERALS}) THEN {text} END"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\s\x{0B}\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def clean_text(text: str) -> str:
    """Replace missing-value tokens with null, then trim whitespace."""
    return strip_whitespace(present(text))


def title_case(text: str) -> str:
    """Convert each sequence of letters to title case."""
    tokens = rf"regexp_extract_all({text}, '\p{{L}}+|\P{{L}}+|^$')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def as_date(text: str) -> str:
    """Parse a release date, yielding null for invalid input."""
    return rf"""CASE WHEN NOT contains({text}, '0000')
        AND regexp_full_match({text}, '\d{{4}}-\d\d-\d\d|\d\d?-[A-Za-z]{{3}}-\d{{4}}')
        THEN coalesce(try_strptime({text}, '%Y-%m-%d'), try_strptime({text}, '%d-%b-%Y')) END"""


def as_integer(text: str, max_digits: int = 18) -> str:
    """Parse an unsigned integer of up to ``max_digits`` digits, yielding null for invalid input."""
    return rf"TRY_CAST(regexp_extract({text}, '^(\d{{1,{max_digits}}})(\.0)?$', 1) AS BIGINT)"


def start_of_week(timestamp: str) -> str:
    """Truncate a timestamp to the start date of its week (Sunday)."""
    return f"({timestamp}::DATE - dayofweek({timestamp})::INTEGER)"


def fill_unknown(text: str) -> str:
    """Replace nulls and empty strings with 'Unknown'."""
    return f"coalesce(nullif({text}, ''), 'Unknown')"


WATERMARK_TIME = r"""CASE WHEN NOT starts_with(max_value, '0000') AND regexp_full_match(
        max_value, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\+00:00)?')
    THEN TRY_CAST(max_value[:19] AS TIMESTAMP) END"""


def rating_watermark(layer: str) -> str:
    """Select a layer's ratings watermark, or null if it has none."""
    return f"""(SELECT max({WATERMARK_TIME}) FROM load_ledger
        WHERE layer = '{layer}' AND dataset_name = 'ratings')"""


def after_watermark(layer: str) -> str:
    """Build a predicate matching ratings after the layer's watermark, or all if it has none."""
    return f"coalesce(rated_at > {rating_watermark(layer)}, true)"


def clean_movies(table: str) -> str:
    """Clean the columns of a raw movie table without dropping rows."""
    return f"""(
        SELECT * REPLACE ({as_date("release_date")} AS release_date,
                          {title_case("primary_genre")} AS primary_genre)
        FROM (SELECT * REPLACE ({clean_text("movie_title")} AS movie_title,
                                {clean_text("release_date")} AS release_date,
                                {clean_text("imdb_url")} AS imdb_url,
                                {clean_text("primary_genre")} AS primary_genre) FROM {table}))"""


def released_movies(table: str, cutoff: str = "TIMESTAMP '1997-09-28'") -> str:
    """Select cleaned, deduplicated movies that have an id and title and were released by the cutoff."""
    return f"""(SELECT DISTINCT * FROM {clean_movies(table)}
        WHERE item_id IS NOT NULL AND movie_title IS NOT NULL AND release_date <= {cutoff})"""


def clean_users(table: str) -> str:
    """Clean the columns of a raw user table without dropping rows."""
    return rf"""(SELECT * REPLACE (regexp_replace({clean_text("age")}, '\.0$', '') AS age,
                                  upper({clean_text("gender")}) AS gender,
                                  {title_case(clean_text("occupation"))} AS occupation,
                                  {clean_text("zip_code")} AS zip_code) FROM {table})"""


def distinct_users(table: str) -> str:
    """Select cleaned, deduplicated users with a non-null id."""
    return f"(SELECT DISTINCT * FROM {clean_users(table)} WHERE user_id IS NOT NULL)"


AGE = r"TRY_CAST(regexp_extract(age, '^\d{1,9}$') AS INTEGER)"


def coerced_users(table: str) -> str:
    """Select cleaned users with a non-null id, coercing blanks and unparseable ages to null."""
    return f"""(SELECT * REPLACE ({AGE} AS age, nullif(gender, '') AS gender,
            nullif(occupation, '') AS occupation, nullif(zip_code, '') AS zip_code)
        FROM {distinct_users(table)})"""


def conforming_users(table: str, key: str) -> str:
    """Select users that have a unique key and pass the gender and age checks, casting age to integer."""
    return f"""(SELECT * REPLACE ({AGE} AS age) FROM {unique_key_rows(distinct_users(table), key)}
        WHERE coalesce(length(gender) <= 1, true) AND (age IS NULL OR {AGE} IS NOT NULL))"""


def unique_key_rows(relation: str, key: str) -> str:
    """Select rows whose key occurs exactly once."""
    return f"(SELECT * FROM {relation} QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"


def upsert_batch(target: str, batch: str, key: str) -> str:
    """Select the result of upserting ``batch`` into ``target`` on ``key``."""
    return f"""(WITH incoming AS {batch}
        SELECT * FROM {target} ANTI JOIN incoming USING ({key})
        UNION ALL BY NAME SELECT * FROM incoming)"""


def versioned_users(batches: str) -> str:
    """Select the stored user dimension after an SCD2 merge of ``batches`` in ``exported_at`` order."""

    def tracked_attributes(alias: str) -> str:
        return f"[coalesce({alias}.occupation, ''), coalesce({alias}.zip_code, '')]"

    return f"""(
        WITH exported AS (
            SELECT * FROM {batches} b WHERE NOT EXISTS (
                FROM stored_users s WHERE s.user_id = b.user_id AND s.valid_from >= b.exported_at)
        ), opened AS (
            SELECT user_id, gender, age, occupation, zip_code, exported_at AS valid_from,
                   NULL::TIMESTAMP AS valid_to, true AS is_current
            FROM exported e
            QUALIFY coalesce(
                {tracked_attributes("e")} <> lag({tracked_attributes("e")}) OVER (PARTITION BY user_id ORDER BY exported_at),
                NOT EXISTS (FROM stored_users s WHERE s.user_id = e.user_id AND s.is_current
                            AND {tracked_attributes("s")} = {tracked_attributes("e")}))
        ), closing AS (
            SELECT v.*, (
                SELECT min(exported_at) FROM exported e
                WHERE v.is_current AND e.user_id = v.user_id AND e.exported_at > v.valid_from
                  AND {tracked_attributes("e")} <> {tracked_attributes("v")}) AS closed_at
            FROM (FROM stored_users UNION ALL FROM opened) v
        )
        SELECT * EXCLUDE (closed_at) REPLACE (coalesce(closed_at, valid_to) AS valid_to,
                                              is_current AND closed_at IS NULL AS is_current)
        FROM closing)"""


def history_from_exports(attributes: str) -> str:
    """Build the SCD2 history of the given attributes from the user exports alone."""
    snapshots = (
        f"(SELECT DISTINCT user_id, {attributes}, exported_at FROM {SALVAGED_EXPORTS})"
    )
    return f"""
        WITH turns AS (
            SELECT * FROM {unique_key_rows(snapshots, "user_id, exported_at")}
            QUALIFY struct_pack({attributes}) IS DISTINCT FROM
                lag(struct_pack({attributes})) OVER (PARTITION BY user_id ORDER BY exported_at))
        SELECT user_id, {attributes}, exported_at AS valid_from,
               lead(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) AS valid_to,
               valid_to IS NULL AS is_current
        FROM turns"""


def rating_batch(relation: str, condition: str) -> str:
    """Filter ratings by ``condition``, then drop keys that occur more than once."""
    return unique_key_rows(f"(SELECT * FROM {relation} WHERE {condition})", RATING_KEY)


SALVAGED_EXPORTS = coerced_users("user_exports")

VALID_RATINGS = """(
    SELECT user_id, item_id, rating,
           make_timestamp(least(greatest(rated_epoch, 0), 2147483647) * 1000000) AS rated_at,
           received_at
    FROM raw_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT isnan(rating)
      AND rated_epoch BETWEEN 0 AND 2147483647)"""

DISTINCT_RATINGS = f"(SELECT DISTINCT {RATING_COLUMNS} FROM {VALID_RATINGS})"

CORRECTED_RATINGS = f"""(SELECT {RATING_COLUMNS} FROM {VALID_RATINGS} QUALIFY
    row_number() OVER (PARTITION BY {RATING_KEY} ORDER BY received_at DESC, rating DESC) = 1)"""

FINITE_RATINGS = "(SELECT * FROM stored_ratings WHERE isfinite(rating))"
