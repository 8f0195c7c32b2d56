-- uses: decoded
SELECT image, split, diagnosis FROM decoded
