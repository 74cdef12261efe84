"""Common table expressions shared by the SQL query definitions (DuckDB dialect)."""

from kithnet.queries.inputs import AS_OF_YEAR


def with_ctes(statement: str, *ctes: str) -> str:
    """Prefix ``statement`` with a WITH clause built from ``ctes``."""
    return f"WITH RECURSIVE {', '.join(ctes)} {statement}"


def _parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def age_sql(birth_date: str) -> str:
    year = f"split_part({birth_date}, '/', 3)"
    is_valid_year = f"regexp_full_match({year}, '[0-9]{{1,9}}')"
    return (
        f"CASE WHEN {is_valid_year} THEN {AS_OF_YEAR} - try_cast({year} AS BIGINT) END"
    )


def format_list_sql(item_expr: str, order_by: str) -> str:
    """Return an aggregate expression that formats a group as ``[a, b]``."""
    return (
        f"'[' || coalesce(string_agg({item_expr}, ', ' ORDER BY {order_by}), '') || ']'"
    )


EXPORTED_LISTS_CTE = rf"""
list_tokens AS (
    SELECT *, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS tokens FROM adjacency_lines
), list_ids AS (
    SELECT file_name, line_no, line_text, {_parse_id_sql("tokens[1]")} AS user_id,
           [{_parse_id_sql("piece")} FOR piece IN string_split(coalesce(tokens[2], ''), ',') IF piece <> '']
               AS friends
    FROM list_tokens WHERE len(tokens) > 0
), list_lines AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user_id'
                   WHEN list_count(friends) < len(friends) THEN 'bad_friend_id' END AS reason
    FROM list_ids
), accepted AS (
    SELECT user_id, friends FROM list_lines WHERE reason IS NULL
), exported AS (
    SELECT user_id, friend_id, count(*) AS times_listed
    FROM (SELECT user_id, unnest(friends) AS friend_id FROM accepted) GROUP BY ALL
), exported_edges AS (
    SELECT e.*, back.user_id IS NOT NULL AS listed_back
    FROM exported e
    LEFT JOIN exported back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
), exported_pairs AS (
    SELECT user_id AS user_a, friend_id AS user_b
    FROM exported_edges WHERE listed_back AND user_id < friend_id
), exported_mutuals AS (
    SELECT user_a, user_b, b.friend_id AS mutual_id
    FROM exported_pairs
    JOIN exported b ON b.user_id = user_b
    SEMI JOIN exported a ON a.user_id = user_a AND a.friend_id = b.friend_id
    WHERE b.friend_id NOT IN (user_a, user_b)
), exported_counts AS (
    SELECT user_a, user_b, count(mutual_id) AS mutual_count
    FROM exported_pairs LEFT JOIN exported_mutuals USING (user_a, user_b) GROUP BY ALL
)"""

EXPORTED_PROFILES_CTE = rf"""
user_lines AS (
    SELECT *, string_split(line_text, ',') AS fields, {_parse_id_sql("fields[1]")} AS user_id
    FROM profile_lines WHERE regexp_matches(line_text, '[^ \t\n\v\f\r]')
), exported_profiles AS (
    SELECT user_id, nullif(fields[2], '') AS name, nullif(fields[4], '') AS address,
           nullif(fields[6], '') AS state, nullif(fields[10], '') AS birth_date,
           count(*) OVER (PARTITION BY user_id) AS line_count
    FROM user_lines WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY file_name DESC, line_no DESC) = 1
)"""

ENTRIES_CTE = """
entries AS (
    SELECT user_id, friend_id, min(listed_at AT TIME ZONE 'UTC') AS since
    FROM friend_links WHERE user_id IS NOT NULL AND friend_id IS NOT NULL GROUP BY ALL
)"""

FRIENDS_CTE = f"""{ENTRIES_CTE},
friends AS (
    SELECT e.user_id, e.friend_id,
           CASE WHEN e.since IS NOT NULL AND back.since IS NOT NULL
                THEN greatest(e.since, back.since) END AS since
    FROM entries e JOIN entries back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
    WHERE e.user_id <> e.friend_id
), friendships AS (
    SELECT user_id AS user_a, friend_id AS user_b, since FROM friends WHERE user_id < friend_id
), sizes AS (
    SELECT user_id, count(*) AS friend_count FROM friends GROUP BY ALL
), mutuals AS (
    SELECT user_a, user_b, b.friend_id AS mutual_id
    FROM friendships
    JOIN friends b ON b.user_id = user_b
    SEMI JOIN friends a ON a.user_id = user_a AND a.friend_id = b.friend_id
), counts AS (
    SELECT user_a, user_b, count(mutual_id) AS mutual_count
    FROM friendships LEFT JOIN mutuals USING (user_a, user_b) GROUP BY ALL
), directed_counts AS (
    SELECT user_a AS user_id, user_b AS friend_id, mutual_count FROM counts
    UNION ALL SELECT user_b, user_a, mutual_count FROM counts
)"""

TWO_HOP_CTE = """
two_steps AS (
    SELECT a.user_id, b.friend_id AS other_id, count(*) AS mutual_count
    FROM friends a JOIN friends b ON b.user_id = a.friend_id
    WHERE a.user_id <> b.friend_id GROUP BY ALL
)"""

ALL_USERS_CTE = """
everyone AS (
    SELECT user_id, coalesce(friend_count, 0) AS friend_count
    FROM sizes FULL JOIN user_profiles USING (user_id)
)"""

AGES_CTE = f"""
ages AS (
    SELECT *, {age_sql("birth_date")} AS age, (floor(age / 10) * 10)::BIGINT AS band
    FROM user_profiles
)"""

YOUNGEST_FRIEND_CTE = f"""{ENTRIES_CTE}, {AGES_CTE},
listed_ages AS (
    SELECT e.user_id, friend_id, age FROM entries e LEFT JOIN ages ON ages.user_id = friend_id
), youngest AS (
    SELECT user_id, min(age) AS min_friend_age,
           first(friend_id ORDER BY age, friend_id) FILTER (age IS NOT NULL) AS youngest_id
    FROM listed_ages GROUP BY ALL
)"""

REQUESTS_CTE = f"""{FRIENDS_CTE},
requests AS (
    SELECT DISTINCT *, least(user_id, other_id) AS user_a, greatest(user_id, other_id) AS user_b
    FROM pair_requests WHERE user_id <> other_id
), asked AS (
    SELECT DISTINCT user_a, user_b FROM requests
), asked_mutuals AS (
    SELECT user_a, user_b, b.friend_id AS mutual_id
    FROM asked
    JOIN friends b ON b.user_id = user_b
    SEMI JOIN friends a ON a.user_id = user_a AND a.friend_id = b.friend_id
), asked_counts AS (
    SELECT user_a, user_b, count(mutual_id) AS mutual_count, count(f.user_a) > 0 AS are_friends
    FROM asked LEFT JOIN asked_mutuals USING (user_a, user_b)
    LEFT JOIN friendships f USING (user_a, user_b) GROUP BY user_a, user_b
)"""

CHANGES_CTE = """
changes AS (
    SELECT DISTINCT * FROM friend_changes
    WHERE COLUMNS(*) IS NOT NULL AND change_kind IN ('add', 'remove')
)"""

MERGED_ENTRIES_CTE = f"""{CHANGES_CTE},
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY user_id, friend_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged AS (
    SELECT user_id, friend_id, change_id, e.user_id IS NOT NULL AS at_start,
           coalesce(change_kind = 'add', true) AS present
    FROM entries e FULL JOIN deciding USING (user_id, friend_id)
), new_friends AS (
    SELECT e.user_id, e.friend_id
    FROM merged e JOIN merged back ON back.user_id = e.friend_id AND back.friend_id = e.user_id
    WHERE e.present AND back.present AND e.user_id <> e.friend_id
), new_counts AS (
    SELECT p.user_id AS user_a, p.friend_id AS user_b, count(a.user_id) AS mutual_count
    FROM new_friends p
    JOIN new_friends b ON b.user_id = p.friend_id
    LEFT JOIN new_friends a ON a.user_id = p.user_id AND a.friend_id = b.friend_id
    WHERE p.user_id < p.friend_id GROUP BY ALL
)"""

MERGED_PROFILES_CTE = """
deciding_edits AS (
    SELECT * FROM profile_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1
), new_profiles AS (
    SELECT user_id, name, address, state, birth_date, changed_at AT TIME ZONE 'UTC' AS changed_at
    FROM deciding_edits WHERE change_kind = 'upsert'
    UNION ALL
    SELECT user_id, name, address, state, birth_date, NULL
    FROM user_profiles ANTI JOIN deciding_edits USING (user_id)
)"""
