SELECT * FROM expected
