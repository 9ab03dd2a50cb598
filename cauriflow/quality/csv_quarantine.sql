SELECT nom_fichier, num_ligne, ligne, raison FROM csv_lignes WHERE raison IS NOT NULL
