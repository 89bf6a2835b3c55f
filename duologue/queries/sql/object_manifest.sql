-- uses: manifest
FROM manifest
