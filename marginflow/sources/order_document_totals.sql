-- Order-level values of every good document.
SELECT * FROM doc_totals
