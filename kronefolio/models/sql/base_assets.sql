SELECT * FROM assets
