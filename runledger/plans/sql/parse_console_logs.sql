WITH matched AS (
    SELECT launch_id, line_no,
           regexp_extract(
               line,
               '(?s)^##------ (?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.{20}) ------## - (\w+) scenario (.+)$',
               ['moment', 'verb', 'scenario']) AS banner,
           regexp_extract(line, '^Running model simulation, batch ([0-9]{1,18}) of ([0-9]{1,18})$',
                          ['batch', 'batches']) AS progress
    FROM console_lines
    WHERE channel = 'out'
), printed AS (
    SELECT *, try_strptime(banner.moment, '%b %d %H:%M:%S %Y') AS moment,
           CASE WHEN strftime(moment, '%b %d %H:%M:%S %Y') = banner.moment AND year(moment) > 0
                THEN banner.verb END AS verb
    FROM matched
)
SELECT launch_id,
       arg_min(banner.scenario, line_no) FILTER (verb = 'Started') AS scenario,
       arg_min(moment, line_no) FILTER (verb = 'Started') AS started_local,
       arg_max(moment, line_no) FILTER (verb = 'Finished') AS finished_local,
       (arg_max(progress.batch, line_no) FILTER (progress.batch <> ''))::BIGINT AS last_batch,
       (arg_max(progress.batches, line_no) FILTER (progress.batch <> ''))::BIGINT AS batches
FROM (SELECT DISTINCT launch_id FROM console_lines)
LEFT JOIN printed USING (launch_id)
GROUP BY launch_id
