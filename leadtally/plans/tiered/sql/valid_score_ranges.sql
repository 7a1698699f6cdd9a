-- The scores that each band allows under each scoring model, both ends included.
SELECT *
FROM (VALUES
    ('V2', 'B03', 575, 609), ('V2', 'B04', 610, 644), ('V2', 'B05', 645, NULL), ('V2', 'CC', 613, NULL),
    ('V3', 'B03', 521, 579), ('V3', 'B04', 580, 650), ('V3', 'B05', 650, NULL), ('V3', 'CC', 630, NULL),
    ('V4', 'B03', 575, 614), ('V4', 'B04', 615, 684), ('V4', 'B05', 685, NULL), ('V4', 'CC', 626, NULL)
) AS ranges (model_version, band, low, high)
