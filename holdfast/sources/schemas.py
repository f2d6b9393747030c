"""Names and declared schemas of the input tables. The first column of each is its ID."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMERS = "raw_clientes"
USAGE = "raw_uso_produto"
TICKETS = "raw_chamados_suporte"
LABELS = "raw_churn_target"
LANDING = "landing_records"
SCENARIOS = "scenario_inputs"


def _schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


# The four raw tables, with the column names that the operational systems export.
RAW_SCHEMAS = {
    CUSTOMERS: _schema(
        id_cliente=StringType,
        nome_empresa=StringType,
        plano=StringType,
        mrr_raw=StringType,
        data_contrato=DateType,
    ),
    USAGE: _schema(
        id_log=StringType,
        id_cliente=StringType,
        data_log=DateType,
        feature_usada=StringType,
        minutos_na_feature=IntegerType,
    ),
    TICKETS: _schema(
        id_chamado=StringType,
        id_cliente=StringType,
        data_abertura=DateType,
        tipo_chamado=StringType,
        prioridade=StringType,
    ),
    LABELS: _schema(id_cliente=StringType, churn_status=IntegerType),
}

SCHEMAS = {
    **RAW_SCHEMAS,
    LANDING: _schema(
        record_id=LongType,
        batch_no=IntegerType,
        received_at=TimestampType,
        target_table=StringType,
        payload=StringType,
    ),
    SCENARIOS: _schema(
        scenario_id=LongType,
        customer_id=StringType,
        submitted_at=TimestampType,
        mrr=DoubleType,
        customer_tenure_days=LongType,
        total_tickets=LongType,
        total_critical_tickets=LongType,
        tickets_last_30d=LongType,
        total_logins=LongType,
        total_minutes=LongType,
        avg_session_minutes=DoubleType,
        distinct_features_used=LongType,
        days_since_last_login=LongType,
    ),
}


def id_column(table: str) -> str:
    """Return the name of the input table's ID column."""
    return SCHEMAS[table].names[0]
