-- uses: renovation_features
SELECT * FROM renovation_features
