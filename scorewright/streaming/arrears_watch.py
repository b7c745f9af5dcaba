"""Alerts for loans that fall behind, kept up by a checkpointed payment stream.

Payments land in whole days, in order. Each micro-batch moves the clock to the
end of its last day and writes two folders named after the batch: the changes it
found, and what every loan has paid so far. It reads only the totals of the batch
before. So a batch that is run again after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.functions.columns import MICROS_PER_DAY
from scorewright.operators.arrears import alerts, arrears_changes
from scorewright.sources.incremental import DailyBatchLoader
from scorewright.sources.tables import file_statuses

PAYMENT_COLUMNS = ["payment_id", "sk_id_curr", "paid_at", "amount_cents"]


class ArrearsWatch:
    def __init__(self, spark: SparkSession, accounts: DataFrame, state_dir: str):
        self.spark = spark
        self.accounts = accounts.select("sk_id_curr", "disbursed_at", "installments", "installment_cents")
        self.state_dir = state_dir.rstrip("/")

    def _loans(self, batch_id: int) -> DataFrame:
        """The loans with their totals after a batch; -1 is before the first."""
        if batch_id < 0:
            return self.accounts.withColumns({"paid": F.lit(0).cast("long"), "known_until": F.lit(None).cast("timestamp")})
        totals = self.spark.read.parquet(f"{self.state_dir}/totals/batch={batch_id}")
        return self.accounts.join(totals, "sk_id_curr", "left").withColumn("paid", F.coalesce("paid", F.lit(0)))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Find the changes of one micro-batch. A payment that comes after its
        day was closed counts from the moment up to which changes are known."""
        loans = self._loans(batch_id - 1)
        known = loans.agg(F.max("known_until")).first()[0]
        day_end = F.timestamp_micros(((F.floor(F.unix_micros(F.max("paid_at")) / MICROS_PER_DAY) + 1) * MICROS_PER_DAY).cast("long"))
        ends = batch.agg(day_end.alias("until")).select(F.greatest("until", F.lit(known).cast("timestamp"))).first()[0]
        until = F.lit(ends).cast("timestamp")
        payments = batch.where("amount_cents is not null").withColumn("paid_at", F.greatest("paid_at", F.lit(known).cast("timestamp")))
        arrears_changes(loans, payments, until).write.mode("overwrite").parquet(f"{self.state_dir}/changes/batch={batch_id}")
        new = payments.groupBy("sk_id_curr").agg(F.sum("amount_cents").alias("new"))
        (loans.join(new, "sk_id_curr", "left")
         .select("sk_id_curr", (F.col("paid") + F.coalesce("new", F.lit(0))).alias("paid"), until.alias("known_until"))
         .write.mode("overwrite").parquet(f"{self.state_dir}/totals/batch={batch_id}"))

    def follow(self, payments: DataFrame, days_per_batch: int) -> None:
        """Land the payments that are new, some days at a time, and process
        them. Redelivered payments count once, however late they come."""
        landing = f"{self.state_dir}/landing"
        loader = DailyBatchLoader(self.spark, landing, "paid_at", "pay_date")
        payments = payments.select(*PAYMENT_COLUMNS)
        while True:
            days = loader.run(payments, days_per_batch)
            if not days and not loader.loaded_batches():
                return
            stream = self.spark.readStream.schema(payments.schema).parquet(landing).dropDuplicates(PAYMENT_COLUMNS)
            (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.state_dir}/checkpoint")
             .trigger(availableNow=True).start().awaitTermination())
            if len(days) < days_per_batch:
                return

    def alerts(self, until: str) -> DataFrame:
        """All alerts raised before ``until``. Deadlines after the last payment
        day are judged by what had been paid then, without storing the result."""
        done = [int(path.split("/batch=")[-1].split("/")[0]) for path, *_ in file_statuses(self.spark, f"{self.state_dir}/totals/batch=*/_SUCCESS")]
        nothing = self.spark.createDataFrame([], "sk_id_curr long, paid_at timestamp, amount_cents long")
        end = F.lit(until).cast("timestamp")
        changes = arrears_changes(self._loans(max(done, default=-1)), nothing, end)
        if done:
            changes = self.spark.read.parquet(f"{self.state_dir}/changes").drop("batch").union(changes)
        return alerts(changes.where(F.col("at") < end))
