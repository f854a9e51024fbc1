-- uses: latest_load_delivery
SELECT * FROM latest_load_delivery
