-- uses: plan_batches
SELECT * FROM plan_batches
