SELECT status, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM feed
WHERE speed IS NOT NULL AND status IS NOT NULL
GROUP BY status
ORDER BY events DESC
