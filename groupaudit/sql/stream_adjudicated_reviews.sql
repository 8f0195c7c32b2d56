-- uses: decisions
SELECT submission_id, image, accepted, rejection_reason, review_status, reviewed_diagnosis, reviewer_confidence, reviewer_notes
FROM decisions
