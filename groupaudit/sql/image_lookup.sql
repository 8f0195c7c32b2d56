SELECT m.image, m.split, f.path
FROM (SELECT DISTINCT image, split FROM lesion_metadata) m
LEFT JOIN (SELECT DISTINCT path FROM image_files) f ON f.path = 'file:/archive/lesions/' || m.split || '/' || m.image || '.png'
