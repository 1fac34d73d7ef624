SELECT severity, created_at AS ticket_date, count(*) AS tickets, count(*) FILTER (sla_breached) AS sla_breaches,
    sla_breaches / tickets AS sla_breach_rate
FROM (SELECT * FROM ${silver_tickets} QUALIFY created_at > max(created_at) OVER () - 30) GROUP BY 1, 2
