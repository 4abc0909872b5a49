"""Synthetic single-day report, small enough to calculate expected results by hand.

AAA has unsorted rows and a fourth expiry. BBB ties with AAA on price change and with CCC on turnover.
CCC has a zero next-month close and zero previous open interest. DDD's price change (-0.125%) is a
rounding tie and its spot price is zero. EEE's negative price change rounds to zero. FFF has a zero
previous close, GGG a null turnover and HHH a null close.
"""

HEADER = (
    "TradDt,FinInstrmTp,TckrSymb,XpryDt,FinInstrmNm,ClsPric,PrvsClsgPric,UndrlygPric,"
    "OpnIntrst,ChngInOpnIntrst,TtlTrfVal"
)

REPORT = f"""\
{HEADER}
2026-04-09,STF,AAA,2026-05-26,AAA26MAYFUT,103,101,101,550,50,90000000
2026-04-09,STF,AAA,2026-04-28,AAA26APRFUT,102,100,101,1100,100,500000000
2026-04-09,STF,AAA,2026-06-30,AAA26JUNFUT,104.5,102,101,210,10,20000000
2026-04-09,STF,AAA,2026-07-28,AAA26JULFUT,106,103,101,140,40,10000000
2026-04-09,STF,BBB,2026-04-28,BBB26APRFUT,204,200,205,900,-100,300000000
2026-04-09,STF,BBB,2026-05-26,BBB26MAYFUT,201,200,205,300,0,40000000
2026-04-09,STF,CCC,2026-04-28,CCC26APRFUT,48,50,48.5,500,500,300000000
2026-04-09,STF,CCC,2026-05-26,CCC26MAYFUT,0,50,48.5,0,0,0
2026-04-09,STF,CCC,2026-06-30,CCC26JUNFUT,49,51,48.5,0,0,0
2026-04-09,STF,DDD,2026-04-28,DDD26APRFUT,799,800,0,1000,-250,100000000
2026-04-09,STF,EEE,2026-04-28,EEE26APRFUT,99999,100000,100000,120,20,200000000
2026-04-09,STF,FFF,2026-04-28,FFF26APRFUT,10,0,10,100,100,900000000
2026-04-09,STF,FFF,2026-05-26,FFF26MAYFUT,10.1,10,10,100,10,800000000
2026-04-09,STF,GGG,2026-04-28,GGG26APRFUT,19,20,19,100,,
2026-04-09,STF,HHH,2026-04-28,HHH26APRFUT,,30,30,100,5,50000000
2026-04-09,STO,AAA,2026-04-28,AAA26APR100CE,3,2,101,9000,900,990000000
2026-04-09,IDF,IDX,2026-04-28,IDX26APRFUT,22000,21000,21900,9000,900,990000000
"""

RISERS_ONLY = "".join(REPORT.splitlines(keepends=True)[:7])
OPTIONS_ONLY = REPORT.replace(",STF,", ",STO,")

LEGACY_REPORT = (
    "KIND,NAME,DUE,LAST,HELD\nF,AAA,28-Apr-2026,100,7\nF,AAA,26-May-2026,101,8\n"
)
