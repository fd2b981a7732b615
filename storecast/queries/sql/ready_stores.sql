-- uses: store_readiness
SELECT store_id FROM store_readiness WHERE status = 'ready'
