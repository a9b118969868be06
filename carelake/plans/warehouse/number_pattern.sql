-- A valid number, captured without the spaces around it.
SELECT '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$' AS number
