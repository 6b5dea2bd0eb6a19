-- uses: accepted_launches, launch_states
WITH ended AS (
    SELECT *, least(submitted_at, until) AS known_at FROM accepted_launches JOIN launch_states USING (launch_id)
)
SELECT f.launch_id, f.scenario, f.state, f.until AS failed_at, r.launch_id AS recovered_by,
       (epoch_us(r.until) - epoch_us(f.until)) / 3.6e9 AS hours_lost,
       CASE WHEN r.launch_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN f.first_year <> r.first_year THEN 'first_year' END,
           CASE WHEN f.last_year <> r.last_year THEN 'last_year' END,
           CASE WHEN f.population <> r.population THEN 'population' END,
           CASE WHEN f.starting_seed <> r.starting_seed THEN 'starting_seed' END,
           CASE WHEN f.runs_per_batch <> r.runs_per_batch THEN 'runs_per_batch' END,
           CASE WHEN f.batches <> r.batches THEN 'batches' END,
           CASE WHEN f.model_path <> r.model_path THEN 'model_path' END) END AS changed
FROM ended f
LEFT JOIN ended r ON r.scenario = f.scenario AND r.state = 'finished' AND r.known_at >= f.until
WHERE f.state IN ('failed', 'killed')
QUALIFY row_number() OVER (PARTITION BY f.launch_id ORDER BY r.known_at, r.launch_id) = 1
