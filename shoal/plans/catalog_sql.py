"""DuckDB SQL versions of the catalog analyses, written for clarity rather than speed."""

from shoal.plans.conditions_sql import build_mining_ctes, scored_rules_sql

# ``coordinates`` unpivots the features to one row per valid track and mean feature column.
POINT_CTES = """
    vectors AS (
        SELECT track_id, list_value(*COLUMNS('__mean__')) AS features,
               len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x)))::INT AS n_bad
        FROM track_features),
    points AS (SELECT track_id, features FROM vectors WHERE n_bad = 0),
    coordinates AS (
        UNPIVOT (SELECT track_id, COLUMNS('__mean__') FROM track_features SEMI JOIN points USING (track_id))
        ON COLUMNS('__mean__') INTO NAME feature VALUE value)"""


def _integer_list_sql(column: str, id_type: str) -> str:
    int_pattern = r"\s*-?(0|[1-9][0-9]*)\s*"
    ids = f"list_transform(regexp_extract_all({column}, '-?[0-9]+'), lambda n: try_cast(n AS {id_type}))"
    is_list = rf"regexp_full_match({column}, '\s*\[({int_pattern}(,{int_pattern})*|\s*)\]\s*')"
    return f"if({is_list} AND list_count({ids}) = len({ids}), {ids}, NULL)"


def summaries(members_table: str, group_keys: str) -> str:
    """Build SQL for feature statistics per group. ``members_table`` must have ``group_keys`` and ``track_id``."""
    return f"""
        SELECT {group_keys}, feature, count(*) AS n_points, sum(value) AS value_sum, sum(value * value) AS square_sum,
               if(min(value) = max(value), min(value), avg(value)) AS centroid,
               if(min(value) = max(value), 0, var_pop(value)) AS variance
        FROM (SELECT DISTINCT {group_keys}, track_id FROM {members_table}) JOIN coordinates USING (track_id)
        GROUP BY {group_keys}, feature"""


def metrics(members_table: str, group_keys: str) -> str:
    """Build SQL for quality metrics per group. ``members_table`` must have ``group_keys`` and ``track_id``."""
    return f"""
        SELECT {group_keys}, n_points, sqrt(r2) AS radius, sqrt(d2) AS diameter,
               if(r2 > 0, n_points / r2, 0) AS density_r, if(d2 > 0, n_points / d2, 0) AS density_d
        FROM (SELECT {group_keys}, n_points, sum(variance) AS r2,
                     if(n_points > 1, 2 * r2 * n_points / (n_points - 1), 0) AS d2
              FROM ({summaries(members_table, group_keys)}) GROUP BY {group_keys}, n_points)"""


_GENRE_CTES = f"""
    entries AS (SELECT track_id, unnest({_integer_list_sql('track__genres', 'BIGINT')}) AS genre_id FROM tracks),
    title_counts AS (
        SELECT cluster_id, title, count(*) AS n_entries, count(DISTINCT track_id) AS n_tracks
        FROM cluster_members JOIN entries USING (track_id) LEFT JOIN genres USING (genre_id) GROUP BY ALL),
    top_titles AS (
        SELECT cluster_id,
               row_number() OVER (PARTITION BY cluster_id ORDER BY n_entries DESC, title NULLS LAST)::INT AS rank,
               title, n_entries
        FROM title_counts QUALIFY rank <= 10)"""

_DELIVERED_VALUE_CTES = r"""
    cells AS (
        SELECT file_id, line_no, split_part(line, ',', 1) AS id, unnest(string_split(line, ',')) AS cell,
               generate_subscripts(string_split(line, ','), 1) AS place
        FROM feature_lines),
    named AS (
        SELECT file_id, place, a.cell || '__' || b.cell || '__' || c.cell AS feature, b.cell AS statistic
        FROM cells a JOIN cells b USING (file_id, place) JOIN cells c USING (file_id, place)
        WHERE a.line_no = 0 AND b.line_no = 1 AND c.line_no = 2
        QUALIFY row_number() OVER (PARTITION BY file_id, feature ORDER BY place) = 1),
    delivered AS (
        SELECT file_id, line_no, feature, try_cast(r.id AS BIGINT) AS track_id,
               if(regexp_full_match(v.cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(v.cell AS DOUBLE)), try_cast(v.cell AS DOUBLE), NULL) AS value
        FROM (SELECT DISTINCT file_id, line_no, id FROM cells) r JOIN named USING (file_id)
        LEFT JOIN cells v USING (file_id, line_no, place)
        WHERE line_no > 2 AND regexp_full_match(r.id, '[0-9]{1,18}') AND statistic = 'mean' AND place > 1)"""

FEATURE_CSV_INGEST = f"WITH {_DELIVERED_VALUE_CTES} SELECT * FROM delivered"

FEATURE_UPSERT = f"""
    WITH {POINT_CTES}, {_DELIVERED_VALUE_CTES},
    wanted AS (
        SELECT column_name AS feature, row_number() OVER () AS slot
        FROM (DESCRIBE SELECT COLUMNS('__mean__') FROM track_features)),
    winners AS (
        SELECT track_id, list(value ORDER BY slot) AS features FROM delivered JOIN wanted USING (feature)
        GROUP BY track_id, file_id, line_no HAVING count(value) = (SELECT count(*) FROM wanted)
        QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY file_id DESC, line_no DESC) = 1)
    SELECT track_id, coalesce(w.features, p.features) AS features,
           CASE WHEN w.features IS NULL THEN 'stored' WHEN p.features IS NULL THEN 'inserted' ELSE 'updated' END
               AS origin
    FROM points p FULL JOIN winners w USING (track_id)"""

_CSV_FIELD = r'(?:"(?:[^"]|"")*")?[^,\n]*'

TRACK_CSV_INGEST = f"""
    WITH files AS (
        SELECT file_id, regexp_extract_all(string_agg(line || chr(10), '' ORDER BY line_no),
                                           '((?:{_CSV_FIELD},)*{_CSV_FIELD})\n', 1) AS texts
        FROM track_lines GROUP BY file_id),
    records AS (
        SELECT file_id, record_no,
               list_transform(
                   regexp_extract_all(text || ',', '({_CSV_FIELD}),', 1),
                   lambda f: nullif(replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                                    || regexp_replace(f, '^"(?:[^"]|"")*"', ''), '')) AS fields
        FROM (SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS record_no FROM files)),
    headers AS (
        SELECT file_id, list_transform(list_zip(a.fields, b.fields), lambda pair: [pair[1], pair[2]]) AS names
        FROM records a JOIN records b USING (file_id) WHERE a.record_no = 1 AND b.record_no = 2)
    SELECT * EXCLUDE (listed), coalesce({_integer_list_sql('listed', 'INT')}, []) AS genre_ids
    FROM (SELECT file_id, try_cast(fields[1] AS BIGINT) AS track_id,
                 fields[list_position(names, ['set', 'subset'])] AS subset,
                 fields[list_position(names, ['track', 'title'])] AS title,
                 fields[list_position(names, ['track', 'information'])] AS information,
                 fields[list_position(names, ['track', 'genres'])] AS listed
          FROM records JOIN headers USING (file_id)
          WHERE record_no > 2 AND regexp_full_match(fields[1], '[0-9]{{1,18}}'))"""

MEMBER_FILE_EXPORT = """
    SELECT cluster_id, row_number() OVER (ORDER BY cluster_id) - 1 AS line_no, count(*) AS n_members,
           string_agg(track_id, ',' ORDER BY track_id) AS line
    FROM cluster_members GROUP BY cluster_id"""

MEAN_FEATURE_VECTORS = f"""
    WITH {POINT_CTES} SELECT track_id, n_bad, if(n_bad = 0, features, NULL) AS features FROM vectors"""

SMALL_SUBSET_VECTORS = f"""
    WITH {POINT_CTES} SELECT track_id, features FROM points JOIN tracks USING (track_id) WHERE set__subset = 'small'"""

MIN_MAX_SCALED_FEATURES = f"""
    WITH {POINT_CTES}
    SELECT track_id, feature,
           coalesce((value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0), 1) AS scaled
    FROM coordinates WINDOW w AS (PARTITION BY feature)"""

TRACK_GENRE_LISTS = f"""
    SELECT track_id, ids IS NOT NULL AS is_list, coalesce(ids, []) AS genre_ids,
           list_transform(coalesce(ids, []), lambda id: title_of[id::BIGINT]) AS titles
    FROM (SELECT track_id, {_integer_list_sql('track__genres', 'INT')} AS ids,
                 (SELECT map(list(genre_id), list(title)) FROM genres) AS title_of
          FROM tracks)"""

CLUSTER_GENRE_COUNTS = f"WITH {_GENRE_CTES} SELECT * FROM title_counts"

RANKED_GENRES = f"WITH {_GENRE_CTES} SELECT * FROM top_titles"

DISTINCTIVE_CLUSTER_GENRES = f"""
    WITH {_GENRE_CTES},
    counts AS (
        SELECT cluster_id, genre_id, count(DISTINCT track_id) AS n_tracks
        FROM cluster_members JOIN entries USING (track_id) GROUP BY ALL),
    lifts AS (
        SELECT *, n_tracks * sum(n_tracks) OVER () / (sum(n_tracks) OVER (PARTITION BY cluster_id)
                  * sum(n_tracks) OVER (PARTITION BY genre_id)) AS lift
        FROM counts)
    SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY lift DESC, genre_id)::INT AS rank,
           genre_id, title, n_tracks, lift
    FROM lifts LEFT JOIN genres USING (genre_id) WHERE n_tracks >= 3 QUALIFY rank <= 10"""

GENRE_ASSOCIATION_RULES = f"""
    WITH {_GENRE_CTES}, {build_mining_ctes('SELECT track_id AS basket, genre_id AS item FROM entries')}
    SELECT * EXCLUDE (prior) FROM ({scored_rules_sql()}) WHERE scaled_lift >= 0.2"""

GENRE_QUALITY_METRICS = f"""
    WITH {POINT_CTES}, {_GENRE_CTES}
    SELECT genre_id, title, m.* EXCLUDE (genre_id)
    FROM ({metrics('entries', 'genre_id')}) m LEFT JOIN genres USING (genre_id)"""

GENRE_PREDICTION = f"""
    WITH {POINT_CTES},
    labels AS (SELECT track_id, track__genre_top AS genre FROM tracks WHERE genre IS NOT NULL),
    closest AS (
        SELECT track_id, genre, sqrt(sum((value - centroid) ** 2 / greatest(variance, 1e-10))) AS distance
        FROM coordinates JOIN ({summaries('labels', 'genre')}) USING (feature) WHERE n_points > 3
        GROUP BY track_id, genre QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY distance, genre) = 1)
    SELECT track_id, genre, distance
    FROM points ANTI JOIN labels USING (track_id) LEFT JOIN closest USING (track_id)"""
