SELECT if(delay_flag, 'Delayed', 'On Time') AS delay_label, count(*) AS events,
    count(*) / sum(count(*)) OVER () AS share
FROM feed
WHERE speed IS NOT NULL AND delay_flag IS NOT NULL
GROUP BY delay_flag
