-- uses: rereview
SELECT * FROM rereview
