"""Hand-written test documents (all names, ids and amounts are made up for the tests)."""

GENERAL_INFO_DOC = """<Doc>
  <RepNo>00042</RepNo>
  <OrganizationPermID>9000000042</OrganizationPermID>
  <CompanyName Type="Legal">Alder &amp; Finch</CompanyName>
  <Production Date="2021-03-01T04:05:06"/>
  <CompanyGeneralInfo>
    <Employees LastUpdated="2020-12-31">1200</Employees>
    <TotalSharesOut Date="2020-12-31" TotalFloat="800000">1000000.0</TotalSharesOut>
    <CommonShareholders Date="2020-12-31">310</CommonShareholders>
    <IncorporatedIn Date="1987" Country="USA"/>
    <PublicSince>1994-06</PublicSince>
  </CompanyGeneralInfo>
  <Advisors><Auditor Code="A1" Name="North Audit"/><Auditor Code="A2" Name="South Audit"/></Advisors>
  <ContactInfo>
    <Address>
      <StreetAddress Line="1">1 Mill Road</StreetAddress>
      <StreetAddress Line="2"/>
      <StreetAddress Line="3">Floor 4</StreetAddress>
      <City>WINSTON-SALEM</City><StateOrRegion>NC</StateOrRegion><PostalCode>02710</PostalCode>
      <Country Code="USA">UNITED STATES</Country>
    </Address>
    <ContactPerson><ContactName>R. Vale</ContactName><ContactTitle>Secretary</ContactTitle></ContactPerson>
    <EMail>info@example.com</EMail>
    <PhoneNumbers>
      <Phone Type="Main"><CountryPhoneCode>1</CountryPhoneCode><CityAreaCode>336</CityAreaCode><Number>5550100</Number></Phone>
      <Phone Type="Fax"><Number>5550101</Number></Phone>
    </PhoneNumbers>
  </ContactInfo>
  <IndexMemberships><ConstituentOf IndexRIC=".X50">Example 50</ConstituentOf></IndexMemberships>
  <IndustryClassification>
    <Taxonomy Type="T1"><Detail Code="0110" Description="Grain" Order="1"/><Detail Code="0120" Order="2"/></Taxonomy>
    <Taxonomy Type="T2"/>
  </IndustryClassification>
  <IssueInformation>
    <Issue ID="1" Type="C" Order="1">
      <IssueXref Type="InstrumentPermID">81</IssueXref><IssueXref Type="QuotePermID">82</IssueXref>
      <IssueDetails ParCurrency="USD" ParValue="0.01" ConversionFactor="1" Votes="1"
        ShsTreas="50" ShsTreasDate="2020-12-31" ShsIssued="1000050" ShsIssuedDate="2020-12-30"
        Float="800000" FloatDate="2020-12-29" ShsOut="1000000" ShsOutDate="2020-12-28"
        ShsAuthorized="5000000" ShsAuthorizedDate="2020-12-27"/>
    </Issue>
    <Issue ID="2" Type="P" Order="2"><IssueDetails ParCurrency="USD"/></Issue>
  </IssueInformation>
  <OfficersInfo>
    <Officer lang="en" ID="7" PersonID="70" PersonPermID="700" OfficerPermID="7000" Rank="1" Status="Both">
      <Submission Type="Annual" Day="1" Month="02" Year="2021"/>
      <NameAndTitle>
        <Info Type="FirstName">Robin</Info><Info Type="Middle/Initial">Q.</Info><Info Type="LastName">Vale</Info>
        <TenureDates>
          <OfficerStart Day="1" Month="02" Year="2010"/><OfficerEnd Day="3" Month="04" Year="2020"/>
          <DirectorStart Day="5" Month="06" Year="2012"/><DirectorEnd Day="7" Month="08" Year="2019"/>
        </TenureDates>
        <Designation>
          <Start Day="1" Month="02" Year="2010"/><End Day="3" Month="04" Year="2020"/>
          <LongTitle>Chair and Chief Executive</LongTitle>
          <Title Order="1" ID="CHR">Chair</Title><Title Order="2" ID="CEO">Chief Executive</Title>
        </Designation>
      </NameAndTitle>
    </Officer>
    <Officer ID="8" OfficerPermID="8000"/>
  </OfficersInfo>
  <TextInfo>
    <Text Type="Summary" Lang="en" LastUpdated="2021-02-01" SourceFilingType="Annual"
      SourceFilingDate="2021-02-01T00:00:00">Mills grain.</Text>
  </TextInfo>
  <WebLinksInfo LastUpdated="2021-01-05T00:00:00"><WebSite Type="Home">https://example.com</WebSite></WebLinksInfo>
</Doc>"""

OFFICER_DOC = """<Doc>
  <RepNo>00042</RepNo>
  <OrganizationPermID>9000000042</OrganizationPermID>
  <CompanyName Type="Legal">Alder &amp; Finch</CompanyName>
  <Production Date="2021-03-01T04:05:06"/>
  <OfficerList>
    <Officer ID="7" OfficerPermID="7000" Active="1" Status="Both" Rank="1">
      <Person ID="70" PersonPermID="700" Active="1"/>
      <Submission Type="Annual" Year="2021" Month="02" Day="1"/>
      <PersonInformation>
        <LastModified Date="2021-02-02"/>
        <Name>
          <Birth Year="1970" Month="05" Day="9"/>
          <Info Type="FirstName">Robin</Info><Info Type="Middle/Initial">Q.</Info><Info Type="LastName">Vale</Info>
        </Name>
        <EducationHistory>
          <Degree Order="1">
            <College ID="C1">Lake College</College><Degree ID="D1">BSc</Degree>
            <Major ID="M1">Physics</Major><Graduation Year="1992"/>
          </Degree>
        </EducationHistory>
        <Certifications><Certificate ID="X1">Accountant</Certificate></Certifications>
      </PersonInformation>
      <PositionInformation>
        <TenureDates>
          <OfficerStart Day="1" Month="02" Year="2010"/><OfficerEnd Day="3" Month="04" Year="2020"/>
          <DirectorStart Day="5" Month="06" Year="2012"/><DirectorEnd Day="7" Month="08" Year="2019"/>
        </TenureDates>
        <Titles>
          <Designation>
            <Start Day="1" Month="02" Year="2010"/><End Day="3" Month="04" Year="2020"/>
            <LongTitle>Chair</LongTitle><Title Order="1" ID="CHR">Chair</Title>
          </Designation>
        </Titles>
        <CommitteeList>
          <Committee>
            <CommitteeName ID="AU">Audit</CommitteeName><Title>Member</Title>
            <Start Year="2013" Month="01" Day="2"/><End Year="2018" Month="03" Day="4"/>
          </Committee>
        </CommitteeList>
      </PositionInformation>
      <TextList><Text Type="Biography">Joined in 2010.</Text></TextList>
      <AffiliationList>
        <Affiliation>
          <Company RepNo="12E34" OrganizationPermID="9000000043" Name="Birch Ltd"/>
          <Officer ID="9" OfficerPermID="9000" Title="Director" Active="0"/>
        </Affiliation>
      </AffiliationList>
      <CompensationPeriod EndDate="2020-12-31">
        <Submission Type="Proxy" Year="2021" Month="03" Day="1"/>
        <CompensationCurrency>USD</CompensationCurrency>
        <StandardizedCompensation>
          <Compensation COA="SAL">9</Compensation><Compensation COA="SAL">10</Compensation>
          <Compensation COA="BON">12.5</Compensation>
        </StandardizedCompensation>
        <CompanySpecificCompensation><Compensation COA="ZZZ">5</Compensation></CompanySpecificCompensation>
      </CompensationPeriod>
      <ContactInformation>
        <EMail>vale@example.com</EMail><Website>https://example.com/vale</Website>
        <PhoneNumbers>
          <Phone Type="Main"><CountryPhoneCode>1</CountryPhoneCode><CityAreaCode>336</CityAreaCode><Number>5550102</Number></Phone>
          <Phone Type="Fax"><Number>5550103</Number></Phone>
        </PhoneNumbers>
      </ContactInformation>
    </Officer>
    <Officer ID="8" OfficerPermID="8000"><ContactInformation><EMail>x@example.com</EMail></ContactInformation></Officer>
  </OfficerList>
</Doc>"""

RELATIONSHIP_DOC = """<Doc>
  <IdList>
    <CoID Type="RepNo">00042</CoID><CoID Type="CompanyName">Alder &amp; Finch</CoID>
    <CoID Type="IRSNo">000000042</CoID><CoID Type="CIKNo">0000000042</CoID>
    <CoID Type="OrganizationPermID">9000000042</CoID>
  </IdList>
  <CompetitorList>
    <Competitor>
      <CompID>12E34</CompID><CompID>9000000043</CompID><CompID>Birch Ltd</CompID><CompID>BRC</CompID>
      <CompCoType>Public</CompCoType><CompCoStatus>Active</CompCoStatus>
    </Competitor>
    <Competitor><CompID>00044</CompID></Competitor>
  </CompetitorList>
  <FiscalPeriod EndDate="2020-12-31" Type="Annual" FiscalYear="2020" StatementDate="2020-12-31">
    <FPHeader>
      <PeriodLength>12</PeriodLength><PeriodType>Months</PeriodType><UpdatedType>Normal</UpdatedType>
      <Source>Annual report</Source><SourceFiling ID="F1"/>
    </FPHeader>
    <CustomerDetails>
      <CustomerOrderNumber Name="Cedar plc" Revenue="120.5" Percent="12.5"/>
      <CustomerOrderNumber Name="Dune SA"/>
    </CustomerDetails>
  </FiscalPeriod>
</Doc>"""

FINANCIAL_DOC = """<Doc>
  <RepNo>00042</RepNo>
  <ReferenceInformation>
    <CompanyInformation>
      <Company Name="Alder &amp; Finch" Type="Public" ActiveStatus="Active"/>
      <LastModified Other="2021-02-01" Financials="2021-02-02"/>
      <LatestFinancials Interim="2020-09-30" Annual="2020-12-31"/>
      <ReportingCurrency ExRateDate="2021-02-26" USDToRepExRate="1.0">USD</ReportingCurrency>
      <CurrentAuditor Name="North Audit" Code="A1"/>
    </CompanyInformation>
    <StatementInfo>
      <COAType>Industry</COAType><BalanceSheetDisplay>Current</BalanceSheetDisplay><CashFlowMethod>Indirect</CashFlowMethod>
    </StatementInfo>
  </ReferenceInformation>
  <FinancialInformation>
    <Availability>
      <AnnualCAS Code="1"/><Interims Code="Q"/><InterimINC Code="2"/><InterimBAL Code="3"/><InterimCAS Code="4"/>
    </Availability>
    <FinancialsLayout>
      <Layout Type="INC">
        <MapItem COA="REV" LineID="10" STDLineID="100" Agg="S" Display="1" Level="1" Precision="1">Revenue</MapItem>
        <MapItem COA="NET" LineID="20" STDLineID="200" Agg="T" Display="1" Level="0" Precision="1">Net income</MapItem>
      </Layout>
      <Layout Type="BAL"><MapItem COA="CSH" LineID="10">Cash</MapItem></Layout>
    </FinancialsLayout>
    <FinancialStatements>
      <Period PeriodType="Annual" PeriodEndDate="2020-12-31">
        <PeriodHeader><FiscalPeriod InterimNumber="4" InterimType="Q" IsHybrid="0" FiscalMonth="12" Year="2020"/></PeriodHeader>
        <PeriodFilings>
          <PeriodFiling PeriodType="Annual" PeriodEndDate="2020-12-31" StatementDate="2020-12-31">
            <PeriodFilingHeader>
              <FinalFiling>0</FinalFiling><OriginalAnnouncement>2021-02-01T08:00:00</OriginalAnnouncement>
              <Currencies RepToConvExRate="1.2" Reported="EUR" ConvertedTo="USD"/><Units Reported="T" ConvertedTo="M"/>
              <Auditor Name="North Audit" Code="A1" Opinion="Unqualified" OpinionCode="U"/>
              <InterimDetails Type="Q" Number="4"/>
            </PeriodFilingHeader>
            <Statement Type="INC" PeriodType="Annual" PeriodEndDate="2020-12-31" StatementDate="2020-12-31">
              <StatementHeader>
                <CompleteStatement>1</CompleteStatement><Flash>0</Flash>
                <PeriodLength Type="Months" Code="M">12</PeriodLength><UpdateType Code="N">Normal</UpdateType>
                <Source Date="2021-02-01">Annual report</Source><SourceFiling ID="F1" IsInternal="0"/>
                <OriginalAnnouncement>2021-02-01T08:00:00</OriginalAnnouncement><Document ID="D1" IsInternal="1"/>
                <SystemDate>2021-02-02</SystemDate><StatementLastUpdated>2021-02-03</StatementLastUpdated>
                <ReportedAccountingStandard>IFRS</ReportedAccountingStandard><Consolidated>1</Consolidated>
                <RestatementReason Type="0">None</RestatementReason>
              </StatementHeader>
              <ValueList>
                <FV COA="REV" LineID="010">964.5</FV><FV COA="NET" LineID="20">-3.25</FV><FV COA="ZZZ" LineID="99">1</FV>
              </ValueList>
            </Statement>
          </PeriodFiling>
          <PeriodFiling PeriodType="Annual" PeriodEndDate="2020-12-31" StatementDate="2021-12-31">
            <PeriodFilingHeader><FinalFiling>1</FinalFiling></PeriodFilingHeader>
            <Statement Type="INC" StatementDate="2021-12-31"><FV COA="REV" LineID="10">960</FV></Statement>
          </PeriodFiling>
        </PeriodFilings>
      </Period>
    </FinancialStatements>
  </FinancialInformation>
</Doc>"""
