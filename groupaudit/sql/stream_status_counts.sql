-- uses: latest
SELECT review_status, count(*) AS cases FROM latest GROUP BY review_status
