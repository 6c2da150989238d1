-- Each PIN's latest assessment by the snapshot year.
-- uses: yearly_assessments
SELECT * FROM yearly_assessments
WHERE assessment_year <= 2023
QUALIFY assessment_year = max(assessment_year) OVER (PARTITION BY pin14)
