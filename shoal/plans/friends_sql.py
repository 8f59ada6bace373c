"""The friend graph analyses in DuckDB SQL, written for clarity rather than speed."""

_GRAPH_CTES = """
    stored AS (
        SELECT user_id, list_filter(string_split(coalesce(friends, ''), ','), lambda t: t <> '') AS friends
        FROM friend_lists WHERE user_id <> ''),
    parsed AS (
        SELECT line_id, sent_at, parts[1] AS user_id,
               list_filter(string_split(parts[2], ','), lambda t: t <> '') AS friends,
               CASE WHEN len(parts) <> 2 THEN 'bad_tabs' WHEN parts[1] = '' THEN 'no_user' ELSE 'ok' END
                   AS status
        FROM (SELECT DISTINCT line_id, sent_at, string_split(line, chr(9)) AS parts FROM adjacency_lines)),
    winners AS (
        SELECT user_id, friends, line_id FROM parsed WHERE status = 'ok'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sent_at DESC, line_id DESC) = 1),
    merged AS (
        SELECT * FROM winners
        UNION ALL SELECT user_id, friends, NULL FROM stored ANTI JOIN winners USING (user_id)),
    links AS (SELECT user_id AS source, unnest(friends) AS target FROM stored),
    new_links AS (SELECT user_id AS source, unnest(friends) AS target FROM merged),
    ids AS (SELECT user_id FROM stored UNION SELECT target FROM links),
    edges AS (SELECT source, target, count(*) AS n FROM links GROUP BY ALL),
    two_way AS (
        SELECT e.source, e.target FROM edges e JOIN edges r ON r.source = e.target AND r.target = e.source
        WHERE e.source <> e.target)"""


def _scores_sql(edge_table: str, mutual_friend_filter: str = "true") -> str:
    return f"""
        SELECT b.target AS user_id, a.source AS candidate, count(*) AS mutual,
               list_sort(list(DISTINCT a.target)) AS via
        FROM {edge_table} a JOIN {edge_table} b ON a.target = b.source
        WHERE a.source <> b.target AND {mutual_friend_filter}
          AND NOT EXISTS (SELECT 1 FROM {edge_table} c WHERE c.source = b.target AND c.target = a.source)
        GROUP BY ALL"""


def _top_ten_sql(scores_query: str, tiebreaker: str = "candidate DESC") -> str:
    return f"""
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, {tiebreaker})::INT AS rank,
               candidate, mutual, via
        FROM ({scores_query}) QUALIFY rank <= 10"""


def _candidate_lists_sql(edge_table: str) -> str:
    return f"""
        SELECT user_id, string_agg(candidate, ',' ORDER BY rank) AS candidates
        FROM ({_top_ten_sql(_scores_sql(edge_table))}) GROUP BY user_id"""


CURRENT_CANDIDATE_LISTS = f"WITH {_GRAPH_CTES} {_candidate_lists_sql('new_links')}"

NEWEST_DELIVERED_LISTS = (
    f"WITH {_GRAPH_CTES} SELECT user_id, line_id, friends FROM winners"
)

ADJACENCY_TEXT_INGEST = f"""
    WITH {_GRAPH_CTES}
    SELECT line_id, status, if(status = 'ok', user_id, NULL) AS user_id,
           if(status = 'ok', friends, NULL) AS friends
    FROM parsed"""

FRIEND_LIST_UPSERT = f"""
    WITH {_GRAPH_CTES}
    SELECT user_id, list_sort(flatten(list(friends))) AS friends, line_id FROM merged GROUP BY ALL"""

FRIEND_EDGES = f"""
    WITH {_GRAPH_CTES}
    SELECT e.source AS user_id, e.target AS friend_id, e.n AS times_listed,
           coalesce(r.n, 0) AS times_listed_back
    FROM edges e LEFT JOIN edges r ON r.source = e.target AND r.target = e.source"""

FRIEND_LIST_AUDIT = f"""
    WITH {_GRAPH_CTES}
    SELECT user_id,
           (SELECT count(*) FROM stored s WHERE s.user_id = ids.user_id) AS n_rows,
           (SELECT count(*) FROM edges WHERE source = user_id AND target <> source) AS n_friends,
           (SELECT count(*) FROM edges WHERE target = user_id AND target <> source) AS n_listed_by,
           (SELECT count(*) FROM edges ANTI JOIN two_way USING (source, target)
            WHERE source = user_id AND target <> source) AS n_one_way,
           (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM edges WHERE source = user_id) AS n_repeats,
           user_id IN (SELECT source FROM edges WHERE source = target) AS lists_self
    FROM ids"""

CANDIDATE_MUTUAL_COUNTS = (
    f"WITH {_GRAPH_CTES} SELECT * EXCLUDE (via) FROM ({_scores_sql('links')})"
)

FRIENDSHIP_MUTUAL_COUNTS = f"""
    WITH {_GRAPH_CTES}
    SELECT f.source AS user_a, f.target AS user_b, count(b.target) AS mutual
    FROM two_way f JOIN two_way a ON a.source = f.source
    LEFT JOIN two_way b ON b.source = f.target AND b.target = a.target
    WHERE f.source < f.target GROUP BY ALL"""

EXPLAINED_RECOMMENDATIONS = f"WITH {_GRAPH_CTES} {_top_ten_sql(_scores_sql('links'))}"

CONFIRMED_FRIEND_RECOMMENDATIONS = f"""
    WITH {_GRAPH_CTES}
    SELECT * EXCLUDE (via) FROM ({_top_ten_sql(_scores_sql('two_way'), 'length(candidate), candidate')})"""

HUB_LIMITED_RECOMMENDATIONS = f"""
    WITH {_GRAPH_CTES},
    hubs AS (
        SELECT source AS id FROM edges GROUP BY ALL HAVING count(*) > 50
        UNION SELECT target FROM edges GROUP BY ALL HAVING count(*) > 50)
    SELECT * EXCLUDE (via) FROM ({_top_ten_sql(_scores_sql('links', 'a.target NOT IN (SELECT id FROM hubs)'))})"""

RECOMMENDATION_REFRESH = f"""
    WITH {_GRAPH_CTES}
    SELECT user_id, earlier.candidates AS old_list, later.candidates AS new_list
    FROM ({_candidate_lists_sql('links')}) earlier
    FULL JOIN ({_candidate_lists_sql('new_links')}) later USING (user_id)
    WHERE earlier.candidates IS DISTINCT FROM later.candidates"""

RECOMMENDATION_HIT_RATE = f"""
    WITH {_GRAPH_CTES}
    SELECT rank, count(*) AS n_shown, count(*) FILTER (list_contains(friends, candidate)) AS n_hits,
           n_hits / n_shown AS hit_rate
    FROM ({_top_ten_sql(_scores_sql('links'))}) JOIN winners USING (user_id) GROUP BY rank"""

FRIEND_COMPONENTS = f"""
    WITH RECURSIVE {_GRAPH_CTES},
    arcs AS (SELECT source, target FROM edges UNION SELECT target, source FROM edges),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM ids WHERE user_id NOT IN (SELECT source FROM arcs WHERE target < source)
        UNION SELECT target, origin FROM reached JOIN arcs ON source = user_id WHERE origin < target)
    SELECT user_id, component, count(*) OVER (PARTITION BY component) AS component_size
    FROM (SELECT user_id, min(origin) AS component FROM reached GROUP BY user_id)"""

EXACT_REACH = f"""
    WITH {_GRAPH_CTES}
    SELECT b.target AS user_id, count(DISTINCT a.source) AS reach
    FROM edges a JOIN edges b ON a.target = b.source GROUP BY ALL"""
