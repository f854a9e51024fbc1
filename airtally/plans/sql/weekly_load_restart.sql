-- uses: weekly_exposure_load
SELECT * FROM weekly_exposure_load
