"""Sale record fields and explicit schemas for the tables that the jobs read."""

# Maps each sale field to its JSON key in the source feed.
FEED_KEYS = {
    "produto": "Produto",
    "categoria": "Categoria do Produto",
    "vendedor": "Vendedor",
    "estado": "Local da compra",
    "tipo_pagamento": "Tipo de pagamento",
    "data_compra": "Data da Compra",
    "preco": "Preço",
    "frete": "Frete",
    "avaliacao": "Avaliação da compra",
    "parcelas": "Quantidade de parcelas",
    "lat": "lat",
    "lon": "lon",
}

SALE_FIELDS = tuple(FEED_KEYS)
TEXT_FIELDS = ("produto", "categoria", "vendedor", "estado", "tipo_pagamento")
NUMERIC_FIELDS = ("preco", "frete", "avaliacao", "parcelas", "lat", "lon")

# Sales have no id, so these cleaned fields form the natural key, compared with null-safe equality.
SALE_KEY = ("produto", "data_compra", "vendedor")
SALE_DETAILS = tuple(field for field in SALE_FIELDS if field not in SALE_KEY)

PAYLOADS_SCHEMA = (
    "payload_id BIGINT, data_particao DATE, fetched_at TIMESTAMP_NTZ, landed_at TIMESTAMP_NTZ, "
    "http_status INT, body STRING"
)

RAW_RECORDS_SCHEMA = (
    "id BIGINT, data STRING, ingestion_time TIMESTAMP_NTZ, data_particao DATE"
)

# The bronze table also stores each record's source file and array position, when known.
BRONZE_SCHEMA = (
    "id BIGINT, data STRING, ingestion_time TIMESTAMP_NTZ, payload_id BIGINT, posicao INT, "
    "data_particao DATE"
)

SALE_SCHEMA = (
    "produto STRING, categoria STRING, vendedor STRING, estado STRING, tipo_pagamento STRING, "
    "data_compra DATE, preco DOUBLE, frete DOUBLE, avaliacao DOUBLE, parcelas DOUBLE, "
    "lat DOUBLE, lon DOUBLE"
)

SILVER_SCHEMA = f"bronze_id BIGINT, {SALE_SCHEMA}, processed_at TIMESTAMP_NTZ"

GEOGRAPHY_SCHEMA = (
    "coordenada_aproximada BOOLEAN, regiao STRING, distancia_sp_km DOUBLE"
)

STATES_SCHEMA = "uf STRING, regiao STRING, lat DOUBLE, lon DOUBLE"
