-- uses: yearly_assessments
SELECT * FROM yearly_assessments
QUALIFY assessment_year = max(assessment_year) OVER (PARTITION BY pin14)
