-- The panel within the study period.
-- uses: master_panel
SELECT * FROM master_panel WHERE obs_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'
