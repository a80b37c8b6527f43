WITH $_reach
SELECT * FROM rollup
