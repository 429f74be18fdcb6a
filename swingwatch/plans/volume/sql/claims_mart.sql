-- uses: labelled_claims
SELECT * FROM labelled_claims
