WITH flux AS (
  SELECT id_expediteur AS de, id_beneficiaire AS vers, sum(montant_fcfa)::BIGINT AS v
  FROM propres WHERE statut = 'Succès' AND type_transaction = 'Transfert' AND de <> vers
  GROUP BY ALL)
SELECT a.de AS id_a, b.de AS id_b, c.de AS id_c, a.v + b.v + c.v AS volume_fcfa,
       least(a.v, b.v, c.v) AS volume_circulaire_fcfa
FROM flux a JOIN flux b ON b.de = a.vers JOIN flux c ON c.de = b.vers AND c.vers = a.de
WHERE a.de < b.de AND a.de < c.de
