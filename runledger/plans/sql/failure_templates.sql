SELECT launch_id,
       trim(regexp_replace(regexp_replace(arg_max(line, line_no), '[0-9]+', '#', 'g'),
                           '[ \t]+', ' ', 'g'), ' ') AS template
FROM console_lines
WHERE channel = 'err' AND regexp_matches(line, '[^ \t]')
  AND launch_id NOT IN (SELECT launch_id FROM run_events WHERE kind = 'finish')
GROUP BY launch_id
