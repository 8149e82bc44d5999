-- The texts that stand for a missing cell.
['', 'NaN', 'nan', '-NaN', '-nan', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL',
 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']
