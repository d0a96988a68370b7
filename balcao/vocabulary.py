"""Codes and labels used in the data. Values are in Portuguese, the shop's working language."""

# Sales channels: stored code and display label.
CHANNELS = {"ecommerce": "E-commerce", "loja_fisica": "Loja física"}

# Weekday names, starting on Sunday to match `dayofweek`.
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")

# Honorifics stripped from the start of a personal name.
HONORIFICS = ("Sr", "Sra", "Srta", "Dr", "Dra")

# Particles that stay lowercase inside a personal name.
NAME_PARTICLES = ("da", "de", "do", "das", "dos", "e")

# Customer segments, highest tier first.
SEGMENTS = ("VIP", "TOP_TIER", "REGULAR")

# Price classes, most expensive first: stored code and display label.
PRICE_CLASSES = {
    "MAIS_CARO_QUE_TODOS": "Mais caro que todos",
    "ACIMA_DA_MEDIA": "Acima da média",
    "NA_MEDIA": "Na média",
    "ABAIXO_DA_MEDIA": "Abaixo da média",
    "MAIS_BARATO_QUE_TODOS": "Mais barato que todos",
}

# Status labels for whether a price position is based on a suspect competitor price.
CONFIRMED = "Confirmado"
TO_CONFIRM = "A confirmar (preço suspeito)"

# Fallback labels for product attributes missing from the catalogue.
UNREGISTERED_LABELS = {
    "nome_produto": "Produto não cadastrado",
    "categoria": "Não cadastrado",
    "marca": "Não cadastrado",
    "faixa_preco": "Não cadastrado",
}

# Severity levels for non-blocking data quality issues, most severe first.
SEVERITIES = ("ALERTA", "INFORMATIVO", "CORRIGIDO")

# Label for the grand total row.
TOTAL = "Total"
