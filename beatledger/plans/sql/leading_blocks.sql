-- uses: busiest_blocks
SELECT * FROM busiest_blocks
