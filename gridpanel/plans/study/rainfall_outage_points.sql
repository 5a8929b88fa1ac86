-- uses: study_panel
SELECT obs_date, regionid, rainfall, outage_count
FROM study_panel
WHERE rainfall IS NOT NULL AND outage_count IS NOT NULL
