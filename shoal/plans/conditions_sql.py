"""DuckDB SQL versions of the condition analyses, written for clarity rather than speed."""

# Expects ``records`` (basket, item). Counts support for itemsets up to size 3 and derives rules from frequent ones.
MINING_CTES = """
    held AS (SELECT DISTINCT basket, item FROM records),
    totals AS (
        SELECT count(DISTINCT basket) AS n_baskets, count(*) AS n_all,
               least(greatest((n_baskets + 999) // 1000, 3), 1000) AS threshold
        FROM records),
    supports AS ({supports}),
    frequent AS (SELECT * FROM supports WHERE support >= (SELECT threshold FROM totals)),
    frequencies AS (
        SELECT item, count(DISTINCT basket) AS support, count(*) AS n_records FROM records GROUP BY item),
    rules AS (
        SELECT a.items AS antecedent_items, array_to_string(a.items, ',') AS antecedent, s.consequent, s.k,
               s.items, s.support, s.support / a.support AS confidence, a.support AS antecedent_support
        FROM (SELECT *, unnest(items) AS consequent FROM frequent) s
        JOIN frequent a ON a.items = list_filter(s.items, lambda item: item <> s.consequent))"""


def _supports_sql(table: str) -> str:
    return f"""
        SELECT len(items)::INT AS k, items, count(*) AS support FROM ({_subsets_sql(table)}) GROUP BY items"""


def _subsets_sql(table: str) -> str:
    return f"""
        SELECT basket, [item] AS items FROM {table}
        UNION ALL SELECT basket, [a.item, b.item] FROM {table} a JOIN {table} b USING (basket)
                  WHERE a.item < b.item
        UNION ALL SELECT basket, [a.item, b.item, c.item]
                  FROM {table} a JOIN {table} b USING (basket) JOIN {table} c USING (basket)
                  WHERE a.item < b.item AND b.item < c.item"""


def build_mining_ctes(records_query: str) -> str:
    """Build the CTEs that mine itemsets and rules from a query returning ``basket`` and ``item`` columns."""
    return f"records AS ({records_query}), {MINING_CTES.format(supports=_supports_sql('held'))}"


def scored_rules_sql(count_col: str = "n_records", total_col: str = "n_all") -> str:
    """Build SQL that scores the mined rules, using ``count_col / total_col`` as the prior."""
    return f"""
        SELECT *, coalesce((lift - min(lift) OVER size) / nullif(max(lift) OVER size - min(lift) OVER size, 0), 1)
                  AS scaled_lift
        FROM (SELECT antecedent, consequent, k, rules.support, confidence,
                     f.{count_col} / (SELECT {total_col} FROM totals) AS prior,
                     confidence - f.{count_col} / (SELECT {total_col} FROM totals) AS interest,
                     rules.support * (SELECT {total_col} FROM totals) / (antecedent_support * f.{count_col}) AS lift
              FROM rules JOIN frequencies f ON f.item = consequent)
        WINDOW size AS (PARTITION BY k)"""


def _parse_date_sql(field: str) -> str:
    return f"""if(regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {field} >= '0001',
                  try_cast({field} AS DATE), NULL)"""


_CONDITION_CTES = f"""
    kept AS (SELECT * FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL),
    lines AS (
        SELECT *, CASE WHEN line = 'START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION' THEN 'header'
                       WHEN len(f) < 5 THEN 'short' WHEN f[3] = '' THEN 'no_patient'
                       WHEN NOT regexp_full_match(f[5], ' *[0-9]{{1,18}} *') THEN 'bad_code'
                       ELSE 'ok' END AS status
        FROM (SELECT DISTINCT *, string_split(line, ',') AS f FROM condition_lines)),
    delivered AS (
        SELECT line_id, sent_at, {_parse_date_sql('f[1]')} AS start_date, {_parse_date_sql('f[2]')} AS stop_date, f[3] AS patient,
               nullif(f[4], '') AS encounter, try_cast(f[5] AS BIGINT) AS code,
               nullif(array_to_string(f[6:], ','), '') AS description
        FROM lines WHERE status = 'ok'),
    {build_mining_ctes('SELECT patient AS basket, code AS item FROM kept')}"""

_PATTERN_CTES = """
    patterns(items, holders) AS (
        SELECT [item], list(basket) FROM held GROUP BY item
        HAVING count(*) >= (SELECT greatest((n_baskets + 99) // 100, 5) FROM totals)
        UNION ALL
        SELECT list_append(items, item), list(basket)
        FROM (SELECT items, unnest(holders) AS basket FROM patterns) JOIN held USING (basket)
        WHERE item > items[-1] GROUP BY items, item
        HAVING count(*) >= (SELECT greatest((n_baskets + 99) // 100, 5) FROM totals))"""

TOP_ITEMSETS = f"""
    WITH {_CONDITION_CTES}
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY support DESC, items)::INT AS rank
    FROM frequent QUALIFY rank <= 10"""

CONDITION_CSV_INGEST = f"""
    WITH {_CONDITION_CTES}
    SELECT line_id, status, start_date, stop_date, patient, encounter, code, description
    FROM lines LEFT JOIN delivered USING (line_id) WHERE status <> 'header'"""

CONDITION_UPSERT = f"""
    WITH {_CONDITION_CTES},
    winners AS (
        SELECT * FROM delivered
        QUALIFY row_number() OVER (PARTITION BY patient, encounter, code ORDER BY sent_at DESC, line_id DESC) = 1)
    SELECT patient, encounter, code, start_date, stop_date,
           if(EXISTS (SELECT 1 FROM kept s WHERE s.patient = w.patient AND s.code = w.code
                      AND s.encounter IS NOT DISTINCT FROM w.encounter), 'updated', 'inserted') AS origin
    FROM winners w
    UNION ALL
    SELECT patient, encounter, code, start_date, stop_date, 'stored' FROM kept s
    ANTI JOIN winners w
      ON s.patient = w.patient AND s.code = w.code AND s.encounter IS NOT DISTINCT FROM w.encounter"""

PATIENT_BASKETS = f"""
    WITH {_CONDITION_CTES}
    SELECT patient, list_sort(list(DISTINCT code)) AS codes, count(*) AS n_records FROM kept GROUP BY patient"""

CONDITION_FREQUENCIES = f"""
    WITH {_CONDITION_CTES}
    SELECT item AS code, support, n_records, n_records / (SELECT n_all FROM totals) AS record_share,
           support / (SELECT n_baskets FROM totals) AS patient_share,
           support >= (SELECT threshold FROM totals) AS is_frequent
    FROM frequencies"""

FREQUENT_PAIRS = f"""
    WITH {_CONDITION_CTES} SELECT items[1] AS code_a, items[2] AS code_b, support FROM frequent WHERE k = 2"""

FREQUENT_TRIPLES = f"""
    WITH {_CONDITION_CTES}
    SELECT items[1] AS code_a, items[2] AS code_b, items[3] AS code_c, support FROM frequent WHERE k = 3"""

TOP_ITEMSETS_REPORT = f"""
    SELECT k, rank, support,
           format(if(k = 1, '{{}}', '({{}})'), array_to_string(items, ', ')) || chr(9) || support AS line
    FROM ({TOP_ITEMSETS})"""

FREQUENT_ITEMSETS_ANY_SIZE = f"""
    WITH RECURSIVE {_CONDITION_CTES}, {_PATTERN_CTES}
    SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS k, len(holders) AS support FROM patterns"""

CLOSED_ITEMSETS = f"""
    WITH RECURSIVE {_CONDITION_CTES}, {_PATTERN_CTES},
    sets AS (SELECT items, len(holders) AS support FROM patterns)
    SELECT array_to_string(s.items, ',') AS itemset, len(s.items)::INT AS k, s.support,
           count(larger.support) = 0 AS is_maximal
    FROM sets s LEFT JOIN sets larger ON len(larger.items) > len(s.items) AND list_has_all(larger.items, s.items)
    GROUP BY s.items, s.support HAVING max(larger.support) IS DISTINCT FROM s.support"""

ITEMSET_SUPPORT_REFRESH = f"""
    WITH {_CONDITION_CTES}, grown AS (SELECT * FROM held UNION SELECT patient, code FROM delivered)
    SELECT array_to_string(items, ',') AS itemset, later.k, coalesce(supports.support, 0) AS old_support,
           later.support AS new_support, old_support < (SELECT threshold FROM totals) AS newly_frequent
    FROM ({_supports_sql('grown')}) later LEFT JOIN supports USING (items)
    WHERE later.support >= (SELECT threshold FROM totals)"""

EXACT_SUPPORTS = f"""
    WITH {_CONDITION_CTES}
    SELECT array_to_string(items, ',') AS itemset, support, (SELECT n_baskets FROM totals) AS n_patients
    FROM supports"""

EXACT_YEARLY_SUPPORTS = f"""
    WITH {_CONDITION_CTES}
    SELECT code, period, count(*) AS n_records, count(DISTINCT patient) AS support
    FROM (SELECT *, unnest([coalesce(year(start_date)::VARCHAR, 'unknown'), 'all']) AS period FROM kept)
    GROUP BY ALL"""

ASSOCIATION_RULES_UNFILTERED = f"WITH {_CONDITION_CTES} {scored_rules_sql()}"

ASSOCIATION_RULES_PATIENT_PRIOR = f"""
    WITH {_CONDITION_CTES} SELECT * FROM ({scored_rules_sql('support', 'n_baskets')}) WHERE scaled_lift >= 0.2"""

DESCRIBED_RULES = f"""
    WITH {_CONDITION_CTES},
    names AS (
        SELECT code, description FROM kept WHERE description IS NOT NULL GROUP BY code, description
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, description) = 1)
    SELECT antecedent_items[1] AS antecedent,
           row_number() OVER (PARTITION BY antecedent_items ORDER BY confidence DESC, consequent)::INT AS rank,
           consequent, a.description AS antecedent_text, c.description AS consequent_text, confidence
    FROM rules LEFT JOIN names a ON a.code = antecedent_items[1] LEFT JOIN names c ON c.code = consequent
    WHERE k = 2 QUALIFY rank <= 5"""

RULE_BASED_SUGGESTIONS = f"""
    WITH {_CONDITION_CTES},
    applying AS (
        SELECT basket, consequent AS item, max(confidence) AS confidence
        FROM ({_subsets_sql('held')}) s JOIN rules ON antecedent_items = s.items
        WHERE confidence >= 0.5 GROUP BY ALL)
    SELECT basket AS patient, row_number() OVER (PARTITION BY basket ORDER BY confidence DESC, item)::INT AS rank,
           item AS code, confidence
    FROM applying ANTI JOIN held USING (basket, item) QUALIFY rank <= 3"""

RULE_HOLDOUT_CHECK = f"""
    WITH {_CONDITION_CTES},
    newcomers AS (
        SELECT DISTINCT patient AS basket, code AS item FROM delivered ANTI JOIN kept USING (patient)),
    seen AS ({_supports_sql('newcomers')})
    SELECT antecedent, consequent, rules.k, confidence, coalesce(a.support, 0) AS n_applicable,
           coalesce(s.support, 0) AS n_confirmed, n_confirmed / a.support AS new_confidence
    FROM rules LEFT JOIN seen a ON a.items = antecedent_items LEFT JOIN seen s ON s.items = rules.items"""

DAILY_LINE_COUNTS = f"""
    WITH {_CONDITION_CTES}
    SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) FILTER (status = 'ok') AS n_valid,
           count(*) FILTER (status = 'header') AS n_headers, count(*) - n_valid - n_headers AS n_rejected
    FROM lines GROUP BY sent_day"""

CONDITION_COUNTS = (
    f"WITH {_CONDITION_CTES} SELECT item AS code, support, n_records FROM frequencies"
)

PAIR_CONFIDENCES = f"""
    WITH {_CONDITION_CTES}
    SELECT a.item AS code_a, b.item AS code_b, frequent.support, frequent.support / a.support AS confidence_ab,
           frequent.support / b.support AS confidence_ba
    FROM frequent JOIN frequencies a ON a.item = items[1] JOIN frequencies b ON b.item = items[2] WHERE k = 2"""
