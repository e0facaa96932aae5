-- uses: converted_steps
SELECT * EXCLUDE (raw_product, raw_process, turn) FROM converted_steps
