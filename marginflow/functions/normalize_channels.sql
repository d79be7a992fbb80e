-- Marketing channel and medium of every export line.
SELECT seq,
  (CASE WHEN regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'undefined') THEN 'Orgânico/Direto' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('insta', 'instagram', 'ig', 'crm-intagram', 'crmintagram', 'crm-inagram', 'crminagram', 'crminstagram') THEN 'Instagram' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'crm-whatsapp', 'crmwhatsapp') THEN 'WhatsApp' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('youtube', 'crm-youtube', 'crmyoutube', 'yc') THEN 'YouTube' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('btg', 'btg360') THEN 'BTG360' WHEN lower(regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('crm-venda', 'crmvenda', 'crm-vendas', 'crmvendas') THEN 'CRM-Vendas' ELSE regexp_replace(utm_source, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS channel,
  (CASE WHEN regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('', 'nan', 'None', 'undefined') THEN 'Orgânico/Direto' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('insta', 'instagram', 'ig', 'crm-intagram', 'crmintagram', 'crm-inagram', 'crminagram', 'crminstagram') THEN 'Instagram' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('whatsapp', 'crm-whatsapp', 'crmwhatsapp') THEN 'WhatsApp' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('youtube', 'crm-youtube', 'crmyoutube', 'yc') THEN 'YouTube' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('btg', 'btg360') THEN 'BTG360' WHEN lower(regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) IN ('crm-venda', 'crmvenda', 'crm-vendas', 'crmvendas') THEN 'CRM-Vendas' ELSE regexp_replace(utm_medium, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END) AS medium
FROM order_lines
