-- uses: violation_features
SELECT * FROM violation_features
