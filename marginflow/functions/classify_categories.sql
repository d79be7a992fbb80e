-- Product class of every export line's category path.
SELECT seq, (CASE WHEN category_path IS NULL OR category_path IN ('', 'nan', 'None') THEN 'Outros' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/458/') OR contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/485/') THEN 'Kit/Duplinha' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/457/') OR contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/8/486/') THEN 'Atacado' WHEN contains(('/' || regexp_replace(category_path, '^/+|/+$', '', 'g') || '/'), '/4/248/') THEN 'Outlet' ELSE 'Regular' END) AS category FROM order_lines
