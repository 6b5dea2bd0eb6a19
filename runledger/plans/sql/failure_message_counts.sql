-- uses: failure_templates
SELECT template, count(*) AS launch_count, min(launch_id) AS example_launch_id,
       count(*) / sum(count(*)) OVER () AS share
FROM failure_templates
GROUP BY template
