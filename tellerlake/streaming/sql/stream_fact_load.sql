-- However the stream is cut into batches, it ends where the batch job does.
-- uses: batch_warehouse_load
SELECT * FROM batch_warehouse_load
