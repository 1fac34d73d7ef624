SELECT org_id, created_at AS ticket_date, severity, count(*) AS tickets, count(*) - count(resolved_at) AS open_tickets,
    count(*) FILTER (sla_breached) AS sla_breaches, sla_breaches / tickets AS sla_breach_rate, avg(csat) AS avg_csat
FROM ${silver_tickets} GROUP BY 1, 2, 3
