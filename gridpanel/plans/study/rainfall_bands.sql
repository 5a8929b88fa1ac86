-- The rainfall bands, each from its lower edge up to but excluding its upper edge.
SELECT * FROM (VALUES
    (1, '0-5', 0, 5), (2, '5-10', 5, 10), (3, '10-20', 10, 20), (4, '20-30', 20, 30),
    (5, '30-50', 30, 50), (6, '50-75', 50, 75), (7, '75-100', 75, 100), (8, '100-150', 100, 150),
    (9, '150+', 150, 250)
) AS bands (bin_no, rainfall_bin, low, high)
