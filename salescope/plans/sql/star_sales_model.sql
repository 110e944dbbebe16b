-- Star model: fact rows with buyer, product and date attributes.
{{star}}
