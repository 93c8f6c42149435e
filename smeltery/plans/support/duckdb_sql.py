"""DuckDB SQL equivalents of the help desk queries."""

from smeltery.plans.duckdb_dialect import word_counts

_TICKETS = "(SELECT DISTINCT ticket_id, issue, resolution FROM support_tickets)"
_REQUESTS = "(SELECT * FROM search_requests WHERE index_name = 'tickets')"

RANKED_TICKETS = f"""
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, ticket_id)
           )::INTEGER AS match_rank,
           ticket_id, issue, resolution, score
    FROM (SELECT q.id AS request_id, t.id AS ticket_id, sum(q.n * t.n) / q.norm / t.norm AS score
          FROM ({word_counts(_REQUESTS, "request_id", "query_text")}) q
          JOIN ({word_counts(_TICKETS, "ticket_id", "issue")}) t USING (word)
          GROUP BY q.id, t.id, q.norm, t.norm)
    JOIN {_TICKETS} USING (ticket_id)
"""

SIMILARITY_SEARCH = f"""
    SELECT m.* FROM ({RANKED_TICKETS}) m JOIN search_requests USING (request_id)
    WHERE match_rank <= coalesce(num_results, 3)
"""

RECOMMENDATIONS = f"""
    SELECT request_id, c.customer_id IS NOT NULL AS customer_found,
           customer_name, plan_name, data_usage_gb, coalesce(ids, []) AS similar_ticket_ids,
           best_score, recommended_resolution
    FROM {_REQUESTS} r
    LEFT JOIN (
        SELECT * FROM support_customers
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY customer_name, plan_name, data_usage_gb) = 1
    ) c ON c.customer_id = r.customer_id
    LEFT JOIN (
        SELECT request_id, list(ticket_id ORDER BY match_rank) AS ids,
               first(score ORDER BY match_rank) AS best_score,
               first(resolution ORDER BY match_rank) AS recommended_resolution
        FROM ({RANKED_TICKETS}) WHERE match_rank <= 3 GROUP BY request_id
    ) USING (request_id)
"""

_UNRESOLVED_TICKETS = (
    "(SELECT DISTINCT * FROM support_tickets WHERE resolution IS NULL)"
)
_RESOLVED_TICKETS = (
    "(SELECT DISTINCT * FROM support_tickets WHERE resolution IS NOT NULL)"
)

BACKLOG_SEARCH = f"""
    SELECT w.ticket_id,
           (row_number() OVER (PARTITION BY w.ticket_id ORDER BY round(score, 9) DESC, s.ticket_id)
           )::INTEGER AS match_rank,
           s.ticket_id AS match_ticket_id, score, s.resolution, s.satisfaction_score
    FROM (SELECT q.id AS waiting, t.id AS solved, sum(q.n * t.n) / q.norm / t.norm AS score
          FROM ({word_counts(_UNRESOLVED_TICKETS, "ticket_id", "issue")}) q
          JOIN ({word_counts(_RESOLVED_TICKETS, "ticket_id", "issue")}) t USING (word)
          GROUP BY q.id, t.id, q.norm, t.norm)
    JOIN {_UNRESOLVED_TICKETS} w ON w.ticket_id = waiting
    JOIN {_RESOLVED_TICKETS} s ON s.ticket_id = solved
    WHERE w.category IS NULL OR w.category = s.category
    QUALIFY match_rank <= 3
"""

PRORATED_CREDIT = """
    SELECT customer_id, monthly_charge, days_remaining,
           monthly_charge * (days_remaining / 30)::DECIMAL(18, 6) AS credit
    FROM support_customers
"""
