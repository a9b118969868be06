-- uses: fct_adverse_events
SELECT reporter_country, report_count: count(*), share: count(*) / sum(count(*)) OVER ()
FROM fct_adverse_events
GROUP BY reporter_country
QUALIFY reporter_country <> 'US'
