"""DuckDB SQL equivalents of the retrieval queries."""

from smeltery.plans.duckdb_dialect import word_counts
from smeltery.plans.energy.duckdb_sql import DAILY_CUSTOMER_USAGE

_REQUESTS = "(SELECT * FROM search_requests WHERE index_name = 'usage')"
_PASSES_FILTERS = """
    (filter_state IS NULL OR state = filter_state)
    AND (filter_plan_name IS NULL OR plan_name = filter_plan_name)
    AND (filter_kwh_above IS NULL OR total_kwh_daily > filter_kwh_above)
"""

SEARCH_RECORDS = f"""
    SELECT *, customer_id || '_' || strftime(reading_date, '%Y%m%d') AS record_id,
           concat('Customer: ', first_name, ' ', last_name, '. Location: ', city, ', ', state,
                  '. Energy plan: ', plan_name, ' (Plan ID: ', plan_id, '). ',
                  CASE WHEN total_kwh_daily > 20 THEN 'High'
                       WHEN total_kwh_daily > 10 THEN 'Medium' ELSE 'Low' END)
               || ' energy usage: ' || total_kwh_daily || ' kWh per day. Daily cost: $'
               || calculated_cost_daily || ' at rate $' || rate_per_kwh
               || ' per kWh. Reading date: ' || reading_date || '.' AS search_text,
           concat(first_name, ' ', last_name, ' customer in ', city, ' ', state, ' on ', plan_name)
               || ' plan using ' || total_kwh_daily || ' kWh daily costing $'
               || calculated_cost_daily AS search_text_short
    FROM ({DAILY_CUSTOMER_USAGE})
"""

FILTERED_SEARCH = f"""
    WITH entries AS MATERIALIZED (
        SELECT *, row_number() OVER () AS entry FROM ({SEARCH_RECORDS})
        WHERE record_id IS NOT NULL AND search_text IS NOT NULL
    ), scores AS (
        SELECT q.id AS request_id, e.id AS entry, sum(q.n * e.n) / q.norm / e.norm AS cosine
        FROM ({word_counts(_REQUESTS, "request_id", "query_text")}) q
        JOIN ({word_counts("entries", "entry", "search_text")}) e USING (word)
        GROUP BY q.id, e.id, q.norm, e.norm
    )
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, record_id)
           )::INTEGER AS match_rank,
           record_id, score
    FROM (SELECT request_id, num_results, record_id, max(cosine) AS score
          FROM scores JOIN entries USING (entry) JOIN search_requests USING (request_id)
          WHERE {_PASSES_FILTERS} GROUP BY ALL)
    QUALIFY match_rank <= coalesce(num_results, 5)
"""

ANSWER_CONTEXT = rf"""
    WITH kept AS (
        SELECT request_id, u.*,
               row_number() OVER (PARTITION BY request_id ORDER BY total_kwh_daily DESC,
                                  u.customer_id, reading_date, calculated_cost_daily) AS number
        FROM {_REQUESTS} JOIN ({DAILY_CUSTOMER_USAGE}) u ON {_PASSES_FILTERS}
        QUALIFY number <= 50
    )
    SELECT request_id, count(number)::INTEGER AS row_count,
           coalesce('Retrieved ' || count(number) || E' rows from the database:\n\n' || string_agg(
               'Row ' || number || E':\n  customer_id: ' || kept.customer_id
               || E'\n  reading_date: ' || coalesce(reading_date::VARCHAR, 'None')
               || E'\n  total_kwh_daily: ' || total_kwh_daily
               || E'\n  calculated_cost_daily: ' || coalesce(calculated_cost_daily::VARCHAR, 'None')
               || E'\n\n', '' ORDER BY number), 'No data found matching the query.') AS context
    FROM {_REQUESTS} LEFT JOIN kept USING (request_id) GROUP BY request_id
"""

RECENT_CONTEXT = r"""
    WITH messages AS (
        SELECT *, row_number() OVER (
                   PARTITION BY conv_id ORDER BY turn DESC NULLS LAST, role DESC, text DESC) AS age,
               CASE WHEN role = 'user' THEN 'User asked: ' || text
                    WHEN length(text) > 150 THEN 'Assistant answered: ' || text[:150] || '...'
                    ELSE 'Assistant answered: ' || text END || E'\n' AS line
        FROM conversations WHERE role IN ('user', 'assistant') AND text IS NOT NULL
    )
    SELECT conv_id, count(age) AS message_count,
           if(count(age) > 2, string_agg(line, '' ORDER BY age DESC) FILTER (age <= 4), '')
               AS recent_context,
           coalesce(list(role || ': ' || text ORDER BY age DESC) FILTER (age <= 10), []) AS history
    FROM (SELECT DISTINCT conv_id FROM conversations) LEFT JOIN messages USING (conv_id)
    GROUP BY conv_id
"""

VALID_VECTORS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x != 0]) > 0
"""

TOP_K_SEARCH = f"""
    WITH usable AS MATERIALIZED ({VALID_VECTORS}),
    means AS (
        SELECT label AS query_label, list(mean ORDER BY i) AS q
        FROM (SELECT label, i, avg(v[i]) AS mean FROM usable, range(1, 65) r(i)
              WHERE label IS NOT NULL GROUP BY ALL)
        GROUP BY label HAVING bool_or(mean != 0)
    )
    SELECT query_label, filtered,
           (row_number() OVER (PARTITION BY query_label, filtered
                               ORDER BY round(score, 9) DESC, vec_id))::INTEGER AS match_rank,
           vec_id, score
    FROM (SELECT *, list_cosine_similarity(q, v) AS score
          FROM means, (VALUES (false), (true)) f(filtered), usable
          WHERE NOT filtered OR label = query_label)
    QUALIFY match_rank <= 5
"""
